"""A fingerprint index of offer records, built once and merged with later loads.

The index has one row per record fingerprint: first occurrence (by
``(loaded_at, id)``), first and last load time and the number of copies.
Every batch of loads contributes a partial index (one partially aggregated
``groupBy`` over just that batch), written to its own partition with
``write_batch``; the index is the combination of all partials (min of
firsts, max of lasts, sum of copies).  The combination is associative, so
the result equals the index built from all rows at once whatever the
batching, and re-merging a batch overwrites its own partition instead of
counting it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.fingerprints import record_fingerprint
from dupelink.operators.exact import order_key
from dupelink.session import scratch_dir
from dupelink.sources.tables import offers
from dupelink.streaming.sinks import read_batches, write_batch

PARTIAL_SCHEMA = ("fingerprint string, first_key decimal(38,0), first_id long, "
                  "first_loaded_at timestamp, last_loaded_at timestamp, copies long")
INDEX_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
BATCH_SPAN = dt.timedelta(days=7)


def partial_index(offers_df: DataFrame) -> DataFrame:
    okey = order_key(F.col("loaded_at"), F.col("id"))
    return (offers_df.select("id", "loaded_at", record_fingerprint().alias("fingerprint"))
            .groupBy("fingerprint")
            .agg(F.min(okey).alias("first_key"), F.min_by("id", okey).alias("first_id"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.count("*").alias("copies")))


def merge_batch(offers_batch: DataFrame, index_path: str, batch_id: int) -> None:
    """Merge one batch of whole loads into the index (idempotent for a given batch id)."""
    write_batch(partial_index(offers_batch), index_path, batch_id)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    partials = read_batches(spark, index_path, PARTIAL_SCHEMA)
    combined = partials.groupBy("fingerprint").agg(
        F.min_by("first_id", "first_key").alias("first_id"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("copies").alias("copies"))
    return combined.select("fingerprint", "first_id", "first_loaded_at", "last_loaded_at",
                           F.col("copies").cast("long").alias("copies"))


def build_and_update_index(offers_df: DataFrame, index_path: str, cutoff: dt.datetime,
                           span: dt.timedelta = BATCH_SPAN) -> None:
    """Build the index from loads before ``cutoff``, then merge later loads span by span."""
    merge_batch(offers_df.where(F.col("loaded_at") < F.lit(cutoff)), index_path, 0)
    last_us = offers_df.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if last_us is None:
        return
    start_us = int(cutoff.timestamp() * 1_000_000)
    span_us = int(span.total_seconds() * 1_000_000)
    k = 1
    while start_us <= last_us:
        # Plain comparisons with timestamp literals reach the Parquet scan as pushed filters.
        lo, hi = F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(start_us + span_us))
        merge_batch(offers_df.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)), index_path, k)
        k, start_us = k + 1, start_us + span_us


def fingerprint_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint index after building it from early loads and merging the rest weekly."""
    path = scratch_dir(spark, "fingerprint-index")
    build_and_update_index(offers(spark, tables_dir), path, INDEX_CUTOFF)
    return read_index(spark, path)
