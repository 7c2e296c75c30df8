"""Feed uploads as a stream: parse, validate and quarantine; merge into offers.

Each micro-batch of arriving files is parsed once (the parsed batch is
persisted for the two writes and released afterwards).  Outputs are
written per batch with ``write_batch``, so a replayed batch overwrites its
own output.

Merging uses merge-on-read: every valid record is appended to a versions
log, and the current offers table is ``merge_versions`` over the starting
table and the log.  Appends cost O(batch); the winner rule is a total
order, so replaying a file changes nothing.  ``compact_versions`` folds the
log into a new starting table when reads get slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dupelink.sources.feeds import merge_versions, parse_feed_files, rejects, valid_records
from dupelink.streaming.sinks import read_batches, write_batch

VALID_SCHEMA = ("file_id long, record_no long, id long, name string, price double, brand string, "
                "description string, category string, received_at timestamp, shop_id long")
REJECT_SCHEMA = "file_id long, record_no long, reason string, raw string"
FEED_SCHEMA = "file_id long, shop_id long, received_at timestamp, file_name string, body string"


def ingest_feed_stream(feed_stream: DataFrame, valid_path: str, reject_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Parse arriving feed files; append valid records and rejects to two tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_files(batch).persist()
        try:
            write_batch(valid_records(parsed), valid_path, batch_id)
            write_batch(rejects(parsed), reject_path, batch_id)
        finally:
            parsed.unpersist()

    writer = feed_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_valid(spark: SparkSession, valid_path: str) -> DataFrame:
    return read_batches(spark, valid_path, VALID_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    return read_batches(spark, reject_path, REJECT_SCHEMA).drop("batch_id")


def merge_feed_stream(feed_stream: DataFrame, versions_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the valid records of arriving files to the versions log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_records(parse_feed_files(batch)), versions_path, batch_id)

    writer = feed_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def merged_offers(spark: SparkSession, base_offers: DataFrame, versions_path: str) -> DataFrame:
    """The current offers table: latest version per id over the base table and the log."""
    return merge_versions(base_offers, read_batches(spark, versions_path, VALID_SCHEMA))


def compact_versions(spark: SparkSession, base_offers: DataFrame, versions_path: str,
                     out_path: str) -> None:
    """Write the merged table as a new starting table (for a fresh versions log)."""
    merged_offers(spark, base_offers, versions_path).write.mode("errorifexists").parquet(out_path)
