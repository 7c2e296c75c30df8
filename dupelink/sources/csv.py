"""CSV record files in and result tables out.

``read_records`` reads comma-separated files with a header, RFC 4180
quoting (doubled quotes, quoted line breaks) and the pandas default
missing-value markers mapped to NULL.

A quoted line break looks like the end of a record, and only the quotes before it
tell otherwise.  So that many tasks can read one file, each counts quotes in its own
part of the file.  The running total of the parts before then tells every line whether
it starts inside a record.  Only lines of records that span several are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dupelink.session import scratch_dir
from dupelink.sources.feeds import MISSING_MARKERS

QUOTING = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _running_total() -> Column:
    """A function that adds up a column in the order of its task's rows."""

    @F.arrow_udf("long")
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        before = 0
        for batch in batches:
            sums = np.cumsum(batch.to_numpy(), dtype=np.int64) + before
            before = int(sums[-1]) if len(sums) else before
            yield pa.array(sums)

    # The order of rows matters, so no filter may move below the function.
    return total.asNondeterministic()


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``path`` as text, without line ends and headers.

    Quotes must come in pairs, as RFC 4180 asks: after one that never closes, the
    rest of its file is one record.  Empty lines between records are skipped.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), (quotes % 2).cast("long").alias("turns"), F.col("value").alias("text"))
    # How a file is dealt to tasks may differ between runs, so lines are written with their counts.
    folder = scratch_dir(spark, "csv")
    lines.withColumn("total", _running_total()("turns")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    # A line with an odd number of quotes opens a record or closes one, in turn.
    blocks = lines.groupBy("file", "block").agg(
        F.min("at").alias("first"), F.min(F.col("total") - F.col("turns")).alias("start"), F.max("total").alias("end"))
    in_order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(F.col("end") - F.col("start")).over(in_order), F.lit(0))
    header = F.when(F.row_number().over(Window.partitionBy("file").orderBy("block")) == 1, F.col("first"))
    # One row per block of a file.
    blocks = blocks.select("file", "block", (held - F.col("start")).alias("shift"), header.alias("header"))
    counted = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "at", "text", "turns", (F.col("total") + F.col("shift")).alias("turn"),
        F.coalesce(F.col("at") == F.col("header"), F.lit(False)).alias("header"))
    whole = (F.col("turns") == 0) & (F.col("turn") % 2 == 0)
    spanning = counted.where(~whole).groupBy("file", F.floor((F.col("turn") + 1) / 2)).agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("lines"), F.max("header").alias("header"))
    records = counted.where(whole).select("text", "header").unionByName(
        spanning.select(F.array_join("lines.text", "\n").alias("text"), "header"))
    return records.where("NOT header").select(F.regexp_replace("text", r"\r\z", "").alias("record")).where("record <> ''")


def read_records(spark: SparkSession, path: str, schema: StructType | str,
                 multi_line: bool = True) -> DataFrame:
    """Typed records from CSV files; missing markers become NULL before typing.

    Columns are found by their names in the header, which all files of ``path``
    share; columns that the header lacks are NULL, and others are ignored.
    ``multi_line`` may be turned off where no quoted field holds a line break; the
    lines then need not be counted first.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    raw = spark.read.options(header=True, **QUOTING).csv(path)
    if multi_line:
        names = ", ".join(f"`{name.replace('`', '``')}` string" for name in raw.columns)
        parsed = F.from_csv("record", names, {**QUOTING, "multiLine": "true"})
        raw = split_records(spark, path).select(parsed.alias("fields")).select("fields.*")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None).cast("string")
        value = F.when(c.isNull() | c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)
        cols.append(value.try_cast(f.dataType).alias(f.name) if f.dataType != StringType() else value.alias(f.name))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result table, replacing any previous output at ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)
