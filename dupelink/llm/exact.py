"""Exact duplicates of whole texts by sorting the corpus on its content.

Texts are equal when they are identical once white space is deleted.  Sampled
splitters range-partition the normalised texts, an external sort places equal
texts next to each other, and each text is compared in full with its
neighbour.  Only the head of a text and a hash travel to the driver as sort
samples, so their size does not depend on how long the texts are.

A text that fills much of a partition by itself is sorted in several runs,
dealt by row id.  The first rows of those runs, a bounded number, are then
compared among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
HEAD_CHARS = 64
# Sampled texts per partition, and how many of them one text may make up
# before it is sorted in runs.
SAMPLE_ROWS = 100
COMMON_ROWS = 25
RUNS = 64


def normalised(text: str | Column) -> Column:
    """The text without white space; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def common_texts(df: DataFrame, text: str, partitions: int) -> list[int]:
    """Hashes of texts that a sample finds too common for one sort run.

    The list is shorter than ``partitions * SAMPLE_ROWS / COMMON_ROWS`` by a
    small factor at most, whatever the size of the corpus.
    """
    rows = df.count()
    if not rows:
        return []
    part = min(1.0, partitions * SAMPLE_ROWS / rows)
    found = (df.select(text).sample(part, seed=17)
             .groupBy(F.xxhash64(normalised(text)).alias("hash")).count()
             .where(F.col("count") >= COMMON_ROWS))
    return sorted(row["hash"] for row in found.collect())


def mark_copies(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Of equal texts the row with the most characters in the original text is
    kept, then the one with the smallest id; a null id comes last, and of rows
    equal in both one is kept.  A null text equals an empty one.  Other columns
    pass through, except that the four added names replace columns so called.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = common_texts(df, text, partitions)
    kept_columns = [c for c in df.columns
                    if c.lower() not in ("keep_id", "group_size", "kept", "text_sha256")]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept_columns]).alias("row"))
    value, key = F.col("row").getField(text), F.col("row").getField(row_id)
    body = normalised(value)
    content = F.xxhash64(body)
    run = F.when(content.isin(common), F.pmod(F.xxhash64(key), F.lit(RUNS))).otherwise(F.lit(-1))
    order = {"head": F.substring(body, 1, HEAD_CHARS), "content": content}
    order |= {"run": run} if common else {}
    rows = (rows.withColumns(order).repartitionByRange(partitions, *order)
            .withColumns({"body": body, "chars": F.char_length(F.coalesce(value, F.lit("")))}))
    equal = (Window.partitionBy(*order, "body")
             .orderBy(F.desc("chars"), key.asc_nulls_last()))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.select(
        "row", *order, "chars", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
        F.first(key).over(whole).alias("keep_id"), F.count(F.lit(1)).over(whole).alias("group_size"),
        F.row_number().over(equal).alias("place"))
    out = [F.col("row").getField(c).alias(c) for c in kept_columns]
    if not common:
        return marked.select(*out, "keep_id", "group_size", (F.col("place") == 1).alias("kept"),
                             "text_sha256")
    # The first row of each run, RUNS for each common text at most.
    firsts = marked.where((F.col("run") >= 0) & (F.col("place") == 1)).select(
        "text_sha256", "run", "chars", "keep_id", "group_size")
    among = Window.partitionBy("text_sha256").orderBy(F.desc("chars"), F.col("keep_id").asc_nulls_last())
    best = firsts.select(
        "text_sha256", F.col("run").alias("best_run"), F.col("keep_id").alias("best_id"),
        F.sum("group_size").over(Window.partitionBy("text_sha256")).alias("total"),
        F.row_number().over(among).alias("rank")).where("rank = 1").drop("rank")
    alone = F.col("best_run").isNull()
    return marked.join(F.broadcast(best), "text_sha256", "left").select(
        *out, F.when(alone, F.col("keep_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.when(alone, F.col("group_size")).otherwise(F.col("total")).alias("group_size"),
        ((F.col("place") == 1) & (alone | (F.col("run") == F.col("best_run")))).alias("kept"),
        "text_sha256")


def drop_copies(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The rows of ``df`` without copies, by the rule of :func:`mark_copies`."""
    renamed = {c: f"c{i}" for i, c in enumerate(df.columns)}
    plain = df.toDF(*renamed.values())
    marked = mark_copies(plain, renamed[text], renamed[row_id])
    return marked.where("kept").select(*[F.col(new).alias(old) for old, new in renamed.items()])
