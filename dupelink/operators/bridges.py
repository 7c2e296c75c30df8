"""Links that alone hold two parts of a graph together.

A breadth-first forest reaches every node from the smallest id of its component.  The
links outside the forest each get a random 128-bit label, and each node the exclusive or
of its links' labels.  Summed over everything below a node, a label counts twice, and so
vanishes, unless its link leaves that part.  A forest link is thus a bridge where the sum
below it is zero.  Sums reach twice as far up in every round, so their number grows with
the logarithm of the forest's depth; the search takes one round per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupelink.operators.components import connected_components
from dupelink.session import scratch_dir


def spanning_forest(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every node that ``roots`` (``id``) reach; roots have no parent.

    ``edges`` holds each undirected link once, in ``lid`` and ``rid``.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "forest")
    ways = (edges.select("lid", "rid").union(edges.select("rid", "lid")).toDF("id", "to")).checkpoint()
    level = roots.select("id", F.lit(None).cast(roots.schema["id"].dataType).alias("parent"))
    # A neighbour of the last level lies in it, in the level before or in the next.
    before, number = level.limit(0), 0
    while True:
        path = f"{folder}/level={number}"
        level.write.parquet(path)
        level = spark.read.schema(level.schema).parquet(path)
        if level.isEmpty():
            return spark.read.schema(level.schema).parquet(folder)
        near = before.select("id").union(level.select("id"))
        before, number = level, number + 1
        level = (level.select("id").join(ways, "id").groupBy("to").agg(F.min("id").alias("parent"))
                 .select(F.col("to").alias("id"), "parent").join(near, "id", "left_anti"))


def sums_below(nodes: DataFrame) -> DataFrame:
    """Each node's ``size``, ``x`` and ``y`` combined with those of all nodes below it.

    ``nodes`` has ``id``, ``parent`` and the three; sizes are added, the others go through
    exclusive or.
    """
    rows = nodes.withColumnRenamed("parent", "above").checkpoint()
    while not (inner := rows.where("above is not null")).isEmpty():
        given = inner.groupBy(F.col("above").alias("id")).agg(
            F.sum("size").alias("more"), F.bit_xor("x").alias("more_x"), F.bit_xor("y").alias("more_y"))
        further = rows.select(F.col("id").alias("above"), F.col("above").alias("next"))
        zero = F.lit(0).cast("long")
        rows = rows.join(given, "id", "left").join(further, "above", "left").select(
            "id", F.col("next").alias("above"), (F.col("size") + F.coalesce("more", zero)).alias("size"),
            F.col("x").bitwiseXOR(F.coalesce("more_x", zero)).alias("x"),
            F.col("y").bitwiseXOR(F.coalesce("more_y", zero)).alias("y")).checkpoint()
    return rows.drop("above")


def bridges(edges: DataFrame, least: int = 2) -> DataFrame:
    """``lid, rid, lid_group, rid_group``: links without which their two ends would part.

    ``edges`` holds undirected pairs ``lid`` and ``rid``; orientation, repeats and links of a
    node to itself don't matter.  The groups count the nodes on either side, and only links
    with ``least`` or more on both are returned, ``lid`` being the smaller id.
    """
    edges = (edges.where("lid != rid").select(F.least("lid", "rid").alias("lid"), F.greatest("lid", "rid").alias("rid"))
             .distinct().checkpoint())
    nodes = edges.select(F.explode(F.array("lid", "rid")).alias("id")).distinct()
    parts = connected_components(nodes, edges).where(F.col("size") >= 2 * least).checkpoint()
    edges = edges.join(parts.select(F.col("id").alias("lid")), "lid", "left_semi")
    forest = spanning_forest(parts.where("id = cluster_id").select("id"), edges)
    links = forest.where("parent is not null").select(
        F.least("id", "parent").alias("lid"), F.greatest("id", "parent").alias("rid"))
    labels = (edges.join(links, ["lid", "rid"], "left_anti")
              .select(F.explode(F.array("lid", "rid")).alias("id"), F.xxhash64("lid", "rid").alias("x"),
                      F.xxhash64("rid", "lid").alias("y"))
              .groupBy("id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")))
    below = sums_below(forest.join(labels, "id", "left").select(
        "id", "parent", F.lit(1).cast("long").alias("size"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("x", "y")]))
    found = (below.where("x = 0 and y = 0").withColumnRenamed("size", "here")
             .join(forest.where("parent is not null"), "id").join(parts.select("id", "size"), "id"))
    there = F.col("size") - F.col("here")
    lower = F.col("id") < F.col("parent")
    return found.where((F.col("here") >= least) & (there >= least)).select(
        F.least("id", "parent").alias("lid"), F.greatest("id", "parent").alias("rid"),
        F.when(lower, F.col("here")).otherwise(there).alias("lid_group"),
        F.when(lower, there).otherwise(F.col("here")).alias("rid_group"))
