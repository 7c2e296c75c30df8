"""Exact duplicates over an offer stream: pairs with first occurrences, and a deduplicated feed.

Offers arrive in load order (all rows of one ``loaded_at`` together).  Each
micro-batch adds the record keys that it is the first to show, with the id of
their first row, to a table beside the stream's checkpoint; keys never expire.
Later batches join their rows to that table, so all work on rows and keys is
done by joins and aggregations, and nothing is kept in memory between batches.

Within a micro-batch the first occurrence is the row with the smallest
``(loaded_at, id)``.  A batch that is run again after a stop reads only the keys
of earlier batches, writes its own anew, and leaves out rows that already
reached the output, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dupelink.functions.fingerprints import digest, record_identity, record_text
from dupelink.operators.exact import order_key
from dupelink.streaming.sinks import path_exists, read_batches, write_batch

OFFER_SCHEMA = ("id long, name string, price double, brand string, description string, "
                "category string, shop_id long, listed_at timestamp, loaded_at timestamp")
KEY_SCHEMA = "_key string, first_id long"


@dataclass(frozen=True)
class RecordStream:
    """Streamed rows with their record ``_key`` and ``_place`` in load order, and what to write of them.

    ``result`` takes a batch's rows, the keys known before and the batch's new keys.
    ``row_id`` names the result's column that holds the id of the row it stems from.
    """

    rows: DataFrame
    result: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    row_id: str


def _pairs_with_first(rows: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
    first = rows.select("_key", F.col("id").alias("rid")).join(known.unionByName(new.select(*known.columns)), "_key")
    return first.join(new.select(F.col("first_id").alias("rid"), "_key"), ["_key", "rid"], "left_anti").select(
        F.col("first_id").alias("lid"), "rid")


def _first_rows(rows: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
    return rows.join(new.select("_key", "_place"), ["_key", "_place"], "left_semi").drop("_key", "_place")


def first_occurrence_pairs_stream(offers_stream: DataFrame) -> RecordStream:
    """Streaming ``(lid, rid)``: every row whose record text arrived before, with the first id."""
    place = order_key(F.col("loaded_at"), F.col("id"))
    return RecordStream(offers_stream.select("id", place.alias("_place"), digest(record_text()).alias("_key")),
                        _pairs_with_first, "rid")


def first_rows_stream(offers_stream: DataFrame) -> RecordStream:
    """Streaming offers without exact copies of rows already emitted (five-field records)."""
    place = order_key(F.col("loaded_at"), F.col("id"))
    return RecordStream(offers_stream.withColumns({"_key": record_identity(), "_place": place}), _first_rows, "id")


def write_once(stream: RecordStream, batch: DataFrame, batch_id: int, sink: str, keys: str) -> None:
    """Append a batch's result to ``sink`` and its new record keys to ``keys``, also if it ran before."""
    spark = batch.sparkSession
    again = path_exists(spark, f"{keys}/batch_id={batch_id}")
    batch = batch.persist()
    try:
        heads = batch.groupBy("_key").agg(F.min_by("id", "_place").alias("first_id"), F.min("_place").alias("_place"))
        known = (read_batches(spark, keys, KEY_SCHEMA, before=batch_id).drop("batch_id")
                 .join(heads.select("_key"), "_key", "left_semi").checkpoint(eager=True))
        new = heads.join(known, "_key", "left_anti").checkpoint(eager=True)
        write_batch(new.select("_key", "first_id"), keys, batch_id)
        result = stream.result(batch, known, new)
        if again and path_exists(spark, sink):
            written = spark.read.schema(result.schema).parquet(sink).select(stream.row_id)
            result = result.join(written.checkpoint(eager=True), stream.row_id, "left_anti").select(*result.columns)
        result.write.mode("append").parquet(sink)
    finally:
        batch.unpersist()


def start_to_parquet(stream: RecordStream, sink: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Append a stream's result to a Parquet folder, each row once."""
    keys = f"{checkpoint.rstrip('/')}/keys"
    writer = (stream.rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_once(stream, batch, batch_id, sink, keys)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
