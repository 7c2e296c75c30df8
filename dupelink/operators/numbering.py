"""Dense global numbering of a sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order columns, pinned
with a reliable checkpoint (so partition contents and order stay fixed
across the two passes below and across task retries), counted per
partition, and numbered as ``partition offset + position in partition``.
The borders of the ranges come from a sample, for which Spark would compute the
rows once more; so they are pinned before as well.
The only data collected into one place is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupelink.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str, start: int = 1,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (break ties with a unique column) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    pinned = ranged.sortWithinPartitions(*order).checkpoint(eager=True)

    with_pos = pinned.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"))
    counts = pinned.groupBy(F.spark_partition_id().alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = with_pos.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(start)
    ).drop("_part", "_pos", "_offset")
