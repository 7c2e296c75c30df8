"""Shuffle a corpus uniformly into shards of equal length.

Two passes, so the corpus need not fit into memory: a seeded hash scatters the
rows into buckets that do, then a Fisher-Yates shuffle puts each bucket in random
order.  The buckets in a row are one random order of the whole corpus, which is
cut into shards whose row counts differ by one at most.

The result depends only on the rows, the seed and the number of buckets: a bucket
is sorted before it is shuffled, so a task that runs again deals the same order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 64 << 20


def shuffle_into_shards(df: DataFrame, shards: int, size: Column, seed: int = 1,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the gapless place in the shard (from 0).

    ``size`` estimates a row's bytes.  Rows may repeat and hold nulls; columns
    named ``shard`` or ``slot`` are replaced.  All columns must be sortable.
    """
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    df = df.select(*columns)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, math.ceil((df.agg(F.sum(size)).first()[0] or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).cast("int")
    # One short row per bucket: where its rows start in the whole order.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("held"))
    starts = counts.select(F.col("bucket").alias("start_of"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"),
                           F.sum("held").over(Window.partitionBy()).alias("rows"))
    full = (df.select(bucket.alias("bucket"), F.struct(*columns).alias("row"))
            .repartitionById(buckets, F.col("bucket"))
            .groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("held")))
    dealt = (full.select("bucket", F.posexplode(F.shuffle("held", seed)).alias("place", "row"))
             .join(F.broadcast(starts), F.col("bucket") == F.col("start_of"))
             .withColumn("at", F.col("start") + F.col("place")))
    shard = F.expr(f"at * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return (dealt.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what ``shuffle_into_shards`` returns, each shard to a folder of its own.

    Every bucket is written by the task that shuffled it, so nothing is shuffled again and
    no file outgrows a bucket.  A shard's files, taken by name, hold its slots in order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
