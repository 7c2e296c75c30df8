"""Typed offers from exported CSV files whose columns stand in any order.

Each file is one row with its whole text.  It is split into records and fields
where it lies, by the patterns that also read feed uploads, and the names in its
header tell which field holds what.  Values that can't be read become NULL and
are reported beside the record, so nothing is lost without notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupelink.operators.partitioning import spread_input
from dupelink.sources.feeds import FIELD, FIELDS, RECORD, field_value, unquote

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _ended(record: Column) -> Column:
    """The record without its line end; a quote left open is closed at the file's end."""
    quotes = F.length(record) - F.length(F.replace(record, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 1, F.concat(record, F.lit('"'))).otherwise(
        F.regexp_replace(record, r"\r\z", ""))


def parse_offer_exports(exports: DataFrame) -> DataFrame:
    """One row per data record: ``export_id``, ``record_no`` (from 1 in each file), the offer
    fields, and ``unread``: which of ``id`` and ``price`` hold text that is no number."""
    body = F.regexp_replace("body", r"^\uFEFF", "")
    records = F.filter(F.transform(F.regexp_extract_all(body, F.lit(RECORD), F.lit(1)), _ended), lambda r: r != "")
    files = spread_input(exports.select("export_id", "body")).select("export_id", records.alias("records"))
    names = F.transform(F.regexp_extract_all(F.get("records", F.lit(0)), F.lit(FIELD), F.lit(1)), unquote)
    rows = files.select("export_id", names.alias("names"),
                        F.posexplode(F.slice("records", 2, F.greatest(F.size("records"), F.lit(0)))).alias("place", "raw"))
    split = rows.select("export_id", "names", (F.col("place") + 1).cast("long").alias("record_no"),
                        F.regexp_extract_all("raw", F.lit(FIELD), F.lit(1)).alias("fields"))
    # A name that the header lacks has position 0, and there is no field before the first.
    texts = split.select("export_id", "record_no", *[
        field_value(F.get("fields", (F.array_position("names", name) - 1).cast("int"))).alias(name)
        for name in FIELDS])
    number = F.when(F.col("id").rlike(_INTEGER), F.col("id").try_cast("long"))
    price = F.when(F.col("price").rlike(_NUMBER), F.col("price").try_cast("double"))
    typed = texts.withColumns({"_id": number, "_price": F.when(F.abs(price) < float("inf"), price)})
    unread = F.concat_ws(",", F.when(F.col("id").isNotNull() & F.col("_id").isNull(), "id"),
                         F.when(F.col("price").isNotNull() & F.col("_price").isNull(), "price"))
    return typed.select("export_id", "record_no", F.col("_id").alias("id"), "name", F.col("_price").alias("price"),
                        "brand", "description", "category", F.nullif(unread, F.lit("")).alias("unread"))
