"""Connected components of a pair graph, for grouping matches into clusters.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contract every component
into a star around its smallest node in O(log^2 n) rounds.  Each round is a
few aggregations and joins on the edge list; the edge list is checkpointed
to the shared checkpoint folder after every round so lineage stays short and
a lost executor recomputes at most one round.  A node of very high degree is
a hot join key.  Adaptive execution splits its rows because the aggregated
side of the join is checkpointed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupelink.session import checkpoint_root


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint(eager=True)
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # Edges arrive oriented larger -> smaller.
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = (e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .where(F.col("u") != F.col("v")))
    return moved.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node points at exactly one root (a node with no smaller neighbour)."""
    inner = e.select(F.col("u").alias("v")).distinct()
    if not e.join(inner, "v", "left_semi").isEmpty():
        return False
    return e.groupBy("u").count().where(F.col("count") > 1).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str = "id",
                         max_rounds: int = 64) -> DataFrame:
    """``id``, ``cluster_id`` (smallest id of its component) and ``size`` for every node.

    ``edges`` holds undirected pairs in columns ``lid`` and ``rid``; their
    orientation and repeats do not matter.  Nodes in no edge are clusters of one.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col("lid") != F.col("rid"))
         .select(F.greatest("lid", "rid").alias("u"), F.least("lid", "rid").alias("v"))
         .distinct().checkpoint(eager=True))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("u").alias(id_col), F.col("v").alias("cluster_id"))
    assigned = (nodes.select(id_col).join(labels, id_col, "left")
                .select(id_col, F.coalesce("cluster_id", F.col(id_col)).alias("cluster_id")))
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").alias("size")).checkpoint(eager=True)
    return assigned.join(sizes, "cluster_id").select(id_col, "cluster_id", "size")
