"""Hourly offer counts by listing time from the offer stream, late arrivals included.

Every micro-batch writes its own counts per listing hour and record, and the
report adds them up.  Nothing is kept in memory between batches, so a row counts
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dupelink.functions.fingerprints import digest, record_text
from dupelink.streaming.sinks import read_batches, write_batch

COUNTS_SCHEMA = "window_start timestamp, record string, offers long, late long"
LATE_AFTER = "1 day"


def hourly_counts_stream(offers_stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    rows = offers_stream.where(F.col("listed_at").isNotNull()).select(
        "listed_at", digest(record_text()).alias("record"),
        (F.col("loaded_at") > F.col("listed_at") + F.expr(f"INTERVAL {LATE_AFTER}")).alias("is_late"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("listed_at", "1 hour"), "record")
                  .agg(F.count("*").alias("offers"), F.count_if("is_late").alias("late"))
                  .select(F.col("window.start").alias("window_start"), "record", "offers", "late"))
        write_batch(counts, path, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """``window_start, offers, distinct_records, late`` over all batches."""
    records = (read_batches(spark, path, COUNTS_SCHEMA).groupBy("window_start", "record")
               .agg(F.sum("offers").alias("offers"), F.sum("late").alias("late")))
    return records.groupBy("window_start").agg(
        F.sum("offers").alias("offers"), F.count("*").alias("distinct_records"), F.sum("late").alias("late"))
