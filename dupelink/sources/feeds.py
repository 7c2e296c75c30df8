"""Parsing raw CSV feed uploads into typed offer records, with a quarantine.

Each feed file is one row whose ``body`` is a whole CSV upload.  Parsing is
a handful of column expressions evaluated where the file lies (no shuffle):

1. drop a leading byte-order mark and check the header line;
2. split the remaining text into records with a quote-aware pattern
   (RFC 4180: a line break inside double quotes belongs to the field,
   doubled quotes stay inside the quoted segment); a record whose quote
   never closes runs to the end of the body;
3. number the non-empty records from 1, split each into fields at commas
   outside quotes, unquote, and map the pandas missing-value markers to NULL;
4. validate: six fields, an integer id, a plain decimal (or missing) price.

Valid records and rejected ones (with the first failing reason) come out of
the same parsed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupelink.operators.partitioning import spread_input

HEADER = "id,name,price,brand,description,category"
FIELDS = ["id", "name", "price", "brand", "description", "category"]

# The values pandas reads as missing by default (plus the empty field).
MISSING_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null"]

# One record: runs of unquoted text and quoted segments up to a line feed,
# or, after a quote that never closes, everything to the end of the body.
RECORD = r'((?:[^"\n]++|"[^"]*+")*+(?:"[^"]*+\z)?)(?:\n|\z)'
# One field: starts at the beginning or right after a comma.
FIELD = r'(?:^|(?<=,))((?:[^",]++|"[^"]*+")*+)'
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

REASONS = ["bad_header", "unterminated", "field_count", "bad_id", "bad_price"]


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    # Loop over runs, not characters: Java recurses once per loop iteration.
    quoted = field.rlike(r'^"(?:[^"]++|"")*+"$')
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def field_value(field: Column) -> Column:
    v = unquote(field)
    return F.when(v.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(v)


def parse_feed_files(feed_files: DataFrame) -> DataFrame:
    """One row per data record of every file with a valid header, plus one row
    (``record_no`` 0) per file with a wrong header.

    Columns: ``file_id, shop_id, received_at, record_no, raw, reason`` (NULL
    for valid records) and the parsed fields ``id, name, price, brand,
    description, category`` (typed; set only for valid records).
    """
    body = F.regexp_replace(F.col("body"), r"^\uFEFF", "")
    files = spread_input(feed_files.select("file_id", "shop_id", "received_at", "body")).select(
        "file_id", "shop_id", "received_at", body.alias("_body"))
    files = files.withColumns({
        "_header": F.regexp_replace(F.regexp_extract(F.col("_body"), r"^([^\n]*)", 1), r"\r$", ""),
        "_rest": F.regexp_replace(F.col("_body"), r"^[^\n]*(?:\n|\z)", ""),
    })
    chunks = F.regexp_extract_all(F.col("_rest"), F.lit(RECORD), 1)
    # A record's text without its final line end; empty lines are skipped.
    texts = F.filter(F.transform(chunks, lambda c: F.regexp_replace(c, r"\r$", "")),
                     lambda t: t != "")
    # A file with a wrong header gives that header as its only record, number 0.
    wrong = F.col("_header") != HEADER
    records = files.select("file_id", "shop_id", "received_at", wrong.alias("_wrong"),
                           F.posexplode(F.when(wrong, F.array("_header")).otherwise(texts)).alias("_pos", "raw"))
    number = F.when(F.col("_wrong"), 0).otherwise(F.col("_pos") + 1).cast("long")
    records = records.withColumn("record_no", number).drop("_pos")

    quotes = F.length("raw") - F.length(F.regexp_replace("raw", '"', ""))
    fields = F.regexp_extract_all(F.col("raw"), F.lit(FIELD), 1)
    parsed = records.withColumns({"_unterminated": (quotes % 2) == 1, "_fields": fields})
    values = {name: field_value(F.try_element_at("_fields", F.lit(i + 1))) for i, name in enumerate(FIELDS)}
    parsed = parsed.withColumns({f"_{k}": v for k, v in values.items()})
    id_ok = F.col("_id").isNotNull() & F.col("_id").rlike(_INTEGER) & F.col("_id").try_cast("long").isNotNull()
    price_ok = F.col("_price").isNull() | F.col("_price").rlike(_DECIMAL)
    reason = (F.when(F.col("_wrong"), "bad_header")
              .when(F.col("_unterminated"), "unterminated")
              .when(F.size("_fields") != 6, "field_count")
              .when(~id_ok, "bad_id")
              .when(~price_ok, "bad_price"))
    valid = reason.isNull()
    return parsed.select(
        "file_id", "shop_id", "received_at", "record_no", "raw", reason.alias("reason"),
        F.when(valid, F.col("_id").try_cast("long")).alias("id"),
        F.when(valid, F.col("_name")).alias("name"),
        F.when(valid, F.col("_price").try_cast("double")).alias("price"),
        F.when(valid, F.col("_brand")).alias("brand"),
        F.when(valid, F.col("_description")).alias("description"),
        F.when(valid, F.col("_category")).alias("category"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """The valid feed records: ``file_id, record_no, id, name, price, brand, description,
    category, received_at`` (and ``shop_id`` of the uploading shop)."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_id", "record_no", "id", "name", "price", "brand", "description", "category",
        "received_at", "shop_id")


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine: ``file_id, record_no, reason, raw``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason", "raw")


def merge_versions(offers: DataFrame, records: DataFrame) -> DataFrame:
    """Latest version per id from the offers table and feed records.

    The stamp of an offers row is ``loaded_at``, of a feed record its file's
    ``received_at``.  The latest stamp wins; on equal stamps a feed record
    beats the offers row, and among feed records the larger ``file_id``,
    then the larger ``record_no``.  One partially aggregated ``max_by`` per id.
    """
    payload = ["name", "price", "brand", "description", "category", "shop_id"]
    base = offers.select(
        "id", *payload, F.col("loaded_at").alias("stamp"), F.lit(0).alias("_src"),
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("record_no"),
        F.lit("offers").alias("source"))
    feed = records.select(
        "id", *payload, F.col("received_at").alias("stamp"), F.lit(1).alias("_src"),
        "file_id", "record_no", F.lit("feed").alias("source"))
    versions = base.unionByName(feed)
    best = versions.groupBy("id").agg(F.max_by(
        F.struct(*payload, "stamp", "source"),
        F.struct("stamp", "_src", "file_id", "record_no")).alias("v"))
    return best.select("id", *[F.col(f"v.{c}").alias(c) for c in payload],
                       F.col("v.stamp").alias("updated_at"), F.col("v.source").alias("source"))
