"""Mix sources to target weights by repeating and sampling whole documents.

Every source gets a share of the total size by its weight, but none is repeated
more than ``max_epochs`` times.  What a capped source can't use is dealt again to
the others by weight, like water that rises to the next rim, until no source is
above its cap.  A source is then taken as many whole times as fit, and the rest
is made up of documents in the order of a seeded hash.  So a source's taken size
misses its target by half a document at most.

All decisions are one row per source; documents are only joined with that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupelink.operators.numbering import global_row_number
from dupelink.session import checkpoint_root

BUCKETS = 1 << 16


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """Give the distinct sources, in code point order and null last, the weights in turn."""
    numbered = global_row_number(sources.select(source).distinct(),
                                 [F.col(source).asc_nulls_last()], "n", start=0)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.select(source, F.get(turn, F.pmod("n", F.lit(len(weights))).cast("int")).alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Each round raises the common level by what the sources capped so far leave
    over; only two sums per round reach the driver.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(max_epochs)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        row = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                          F.count_if(full)).first()
        if row[2] == capped or not row[1]:
            break
        capped, level = row[2], (total - (row[0] or 0.0)) / row[1]
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def plan_mixture(df: DataFrame, weights: DataFrame, size: Column, source: str = "source",
                 row_id: str = "doc_id", max_epochs: float = 3, seed: int = 1) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``whole`` repetitions and the ``last``
    place in the seeded order that is taken once more (null: none).

    ``weights`` holds ``source`` and ``weight`` (above 0) for every source; a
    null source is a source of its own.
    """
    checkpoint_root(df.sparkSession)
    place = _place(row_id, seed)
    sized = df.select(F.col(source).alias("source"), size.alias("size"),
                      place.alias("place")).checkpoint()
    named = weights.select(F.col(source).alias("name"), "weight")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
               .checkpoint())
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    planned = (fill_targets(sources, max_epochs).withColumn("whole", whole)
               .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
               .checkpoint())
    # The bucket of places in which the wanted size is reached, then the place itself.
    bucket = F.shiftright("place", 48)
    by_source = Window.partitionBy("source")
    buckets = (sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("held"))
               .withColumn("before", F.sum("held").over(by_source.orderBy("bucket")) - F.col("held")))
    wanted = planned.select(F.col("source").alias("name"), "wanted").where("wanted > 0")
    reached = (buckets.join(wanted, F.col("source").eqNullSafe(F.col("name")))
               .where("before < wanted and before + held >= wanted")
               .select("name", F.col("bucket").alias("reached"), F.col("wanted") - F.col("before"))
               .toDF("name", "reached", "rest").checkpoint())
    running = F.sum("size").over(by_source.orderBy("place"))
    last = (sized.join(reached, F.col("source").eqNullSafe(F.col("name"))
                       & (bucket == F.col("reached")))
            .withColumn("half", running - F.col("size") / 2)
            .where("half <= rest").groupBy("source").agg(F.max("place").alias("place")))
    cut = reached.join(last, F.col("name").eqNullSafe(F.col("source")), "left").select(
        "name", F.coalesce("place", F.shiftleft("reached", 48) - 1).alias("last"))
    return (planned.join(cut, F.col("source").eqNullSafe(F.col("name")), "left")
            .select(F.col("source").alias("mix_source"), "source_size", "target", "whole", "last")
            .checkpoint())


def _place(row_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(row_id))


def _planned(df: DataFrame, plan: DataFrame, source: str, row_id: str, seed: int) -> DataFrame:
    """Each row as ``row``, with the plan's columns and ``times``, how often the mix takes it."""
    rows = df.select(F.struct("*").alias("row"), F.col(source).alias("row_source"), _place(row_id, seed).alias("place"))
    once_more = F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("long")
    return (rows.join(plan, F.col("row_source").eqNullSafe(F.col("mix_source")))
            .withColumn("times", F.col("whole") + once_more).drop("row_source", "place"))


def repetitions(df: DataFrame, plan: DataFrame, source: str = "source", row_id: str = "doc_id",
                seed: int = 1) -> DataFrame:
    """``df`` with the plan's columns and ``times``, how often the mix takes each row.

    These replace columns of ``df`` that are called the same.
    """
    added = [*plan.columns, "times"]
    kept = [c for c in df.columns if c.lower() not in added]
    return _planned(df, plan, source, row_id, seed).select(
        *[F.col("row").getField(c).alias(c) for c in kept], *added)


def take(df: DataFrame, plan: DataFrame, source: str = "source", row_id: str = "doc_id", seed: int = 1) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``df`` alone."""
    turns = F.sequence(F.lit(1).cast("long"), F.col("times"))
    return (_planned(df, plan, source, row_id, seed).where("times > 0")
            .select("row", F.explode(turns)).select("row.*"))
