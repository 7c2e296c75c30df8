"""Exact-duplicate jobs: fingerprints, pair listings, deduplicated tables.

Text is compared character for character (case, white space and Unicode
form matter).  Groups are formed on the SHA-256 digest of the compared
text, so shuffles carry 64-character digests rather than whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.fingerprints import (RECORD_FIELDS, digest, fingerprint, record_fingerprint,
                                             record_identity, record_text)
from dupelink.operators.exact import duplicate_groups, first_occurrence_pairs, keep_first, order_key
from dupelink.operators.numbering import global_row_number
from dupelink.sources.tables import offers, read_table, titles

OFFER_COLUMNS = ["id", "name", "price", "brand", "description", "category", "shop_id",
                 "listed_at", "loaded_at"]


def title_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, fingerprint``: SHA-256 hex of each title as stored; NULL title gives NULL."""
    return titles(spark, tables_dir).select("id", fingerprint("title").alias("fingerprint"))


def offer_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, fingerprint``: SHA-256 hex of ``name|price|brand|description|category``."""
    return offers(spark, tables_dir).select("id", record_fingerprint().alias("fingerprint"))


def exact_title_pairs(titles_df: DataFrame) -> DataFrame:
    """``lid, rid``: each repeat of a title paired with the smallest id holding that title."""
    keyed = titles_df.where(F.col("title").isNotNull()).select("id", digest(F.col("title")).alias("_k"))
    return first_occurrence_pairs(keyed, "_k", "id", order=[])


def exact_title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered listing ``n, lid, rid`` of repeated titles, ``n`` from 0 in ``rid`` order."""
    pairs = exact_title_pairs(titles(spark, tables_dir))
    numbered = global_row_number(pairs, [F.col("rid")], "n", start=0)
    return numbered.select("n", "lid", "rid")


def exact_record_pairs(offers_df: DataFrame) -> DataFrame:
    """``lid, rid, loaded_at``: offers whose record text repeats an earlier offer's.

    The first occurrence is the earliest ``loaded_at``, ties to the smaller id;
    ``loaded_at`` is that of the later (``rid``) row.
    """
    keyed = offers_df.select("id", "loaded_at", digest(record_text()).alias("_k"))
    return first_occurrence_pairs(keyed, "_k", "id", order=["loaded_at"], keep=["loaded_at"])


def exact_offer_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered listing ``n, lid, rid`` of repeated offer records, in (loaded_at, id) order of rid."""
    pairs = exact_record_pairs(offers(spark, tables_dir))
    numbered = global_row_number(pairs, [F.col("loaded_at"), F.col("rid")], "n", start=0)
    return numbered.select("n", "lid", "rid")


def exact_offer_name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered listing ``n, lid, rid`` of offers repeating an earlier offer's name exactly."""
    named = offers(spark, tables_dir).where(F.col("name").isNotNull())
    keyed = named.select("id", "loaded_at", digest(F.col("name")).alias("_k"))
    pairs = first_occurrence_pairs(keyed, "_k", "id", order=["loaded_at"], keep=["loaded_at"])
    numbered = global_row_number(pairs, [F.col("loaded_at"), F.col("rid")], "n", start=0)
    return numbered.select("n", "lid", "rid")


def repeated_values(df: DataFrame, columns: list[str], row_id: str, order: list[str]) -> DataFrame:
    """``column_name, lid, rid``: each repeat of a value in any of ``columns``, with its first row.

    Numbers repeat each other when they are equal; NULL and NaN never do.
    """
    def text(name: str) -> Column:
        if df.schema[name].dataType.typeName() not in ("double", "float"):
            return F.col(name).cast("string")
        # Adding zero turns -0.0 into 0.0.
        return F.when(~F.isnan(name), (F.col(name) + F.lit(0.0)).cast("string"))

    values = F.array(*[F.struct(F.lit(name).alias("column_name"), text(name).alias("_value")) for name in columns])
    keyed = (df.select(row_id, *order, F.inline(values)).where(F.col("_value").isNotNull())
             .withColumn("_k", digest(F.concat("column_name", F.lit("\n"), "_value"))))
    return first_occurrence_pairs(keyed, "_k", row_id, order, keep=["column_name"]).select(
        "column_name", "lid", "rid")


def exact_duplicates_by_column(spark: SparkSession, tables_dir: str, table: str = "offers",
                               columns: list[str] = RECORD_FIELDS, row_id: str = "id",
                               order: list[str] = ["loaded_at"]) -> DataFrame:
    """Repeated values of any columns of a table, each column by itself.

    The first row with a value is the one with the smallest ``order`` (a timestamp
    column, or none), then the smallest id.  By default these are the names, prices,
    brands, descriptions and categories of offers.
    """
    return repeated_values(read_table(spark, tables_dir, table), columns, row_id, order)


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lid, rid``: documents repeating the text of a document with a smaller id."""
    docs = read_table(spark, tables_dir, "documents")
    keyed = docs.where(F.col("text").isNotNull()).select(F.col("doc_id"), digest(F.col("text")).alias("_k"))
    return first_occurrence_pairs(keyed, "_k", "doc_id", order=[])


def dedupe_offers_df(offers_df: DataFrame) -> DataFrame:
    """Offers without exact copies of the five record fields; the first-loaded row of each stays."""
    return keep_first(offers_df.select(*OFFER_COLUMNS), record_identity(), ["loaded_at", "id"])


def dedupe_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_offers_df(offers(spark, tables_dir))


def dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents keeping the smallest doc_id of each distinct text; NULL texts all stay."""
    docs = read_table(spark, tables_dir, "documents")
    cols = ["doc_id", "text", "lang", "source", "n_chars"]
    return keep_first(docs.select(*cols), digest(F.col("text")), ["doc_id"], keep_null="text")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fingerprint, first_id, ids, copies`` for every record text held by two or more offers."""
    keyed = offers(spark, tables_dir).select("id", "loaded_at", record_fingerprint().alias("fingerprint"))
    return duplicate_groups(keyed, "fingerprint", "id", ["loaded_at"]).select(
        "fingerprint", "first_id", "ids", "copies")


def duplicate_rate_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: offers, copies (rows deduplication drops) and their share.

    The shop of each record's first occurrence comes from one partially
    aggregated ``min_by`` per record; no row-level join is needed.
    """
    o = offers(spark, tables_dir).select("id", "shop_id", "loaded_at", record_identity().alias("_k"))
    first_shop = o.groupBy("_k").agg(
        F.min_by("shop_id", order_key(F.col("loaded_at"), F.col("id"))).alias("shop_id"))
    kept = first_shop.groupBy("shop_id").agg(F.count("*").alias("kept"))
    per_shop = o.groupBy("shop_id").agg(F.count("*").alias("offers"))
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "shop_name")
    joined = shops.join(per_shop, "shop_id", "left").join(kept, "shop_id", "left")
    n = F.coalesce(F.col("offers"), F.lit(0))
    copies = n - F.coalesce(F.col("kept"), F.lit(0))
    return joined.select("shop_id", "shop_name", n.alias("offers"), copies.alias("copies"),
                         F.try_divide(copies.cast("double"), n.cast("double")).alias("copy_share"))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the queries above return; the test suite compares.

EXACT_TITLE_DUPLICATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rid) - 1 AS BIGINT) AS n, lid, rid
FROM (SELECT min(id) OVER (PARTITION BY title) AS lid, id AS rid
      FROM titles WHERE title IS NOT NULL)
WHERE lid <> rid
"""

EXACT_DOCUMENT_DUPLICATES_SQL = """
SELECT lid, rid
FROM (SELECT min(doc_id) OVER (PARTITION BY text) AS lid, doc_id AS rid
      FROM documents WHERE text IS NOT NULL)
WHERE lid <> rid
"""

DEDUPE_DOCUMENTS_SQL = """
SELECT doc_id, text, lang, source, n_chars
FROM (SELECT *, min(doc_id) OVER (PARTITION BY text) AS first_id FROM documents)
WHERE text IS NULL OR doc_id = first_id
"""

TITLE_FINGERPRINTS_SQL = """
SELECT id, sha256(title) AS fingerprint FROM titles
"""

_RECORD_TEXT_SQL = """
concat_ws('|', coalesce(name, 'nan'),
          CASE WHEN price IS NULL OR isnan(price) THEN 'nan' ELSE CAST(price AS VARCHAR) END,
          coalesce(brand, 'nan'), coalesce(description, 'nan'), coalesce(category, 'nan'))
"""

EXACT_OFFER_DUPLICATES_SQL = f"""
WITH r AS (SELECT id, loaded_at, {_RECORD_TEXT_SQL} AS t FROM offers),
f AS (SELECT id, loaded_at,
             first_value(id) OVER (PARTITION BY t ORDER BY loaded_at, id) AS lid FROM r)
SELECT CAST(row_number() OVER (ORDER BY loaded_at, id) - 1 AS BIGINT) AS n, lid, id AS rid
FROM f WHERE id <> lid
"""

EXACT_OFFER_NAME_DUPLICATES_SQL = """
WITH f AS (SELECT id, loaded_at,
                  first_value(id) OVER (PARTITION BY name ORDER BY loaded_at, id) AS lid
           FROM offers WHERE name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY loaded_at, id) - 1 AS BIGINT) AS n, lid, id AS rid
FROM f WHERE id <> lid
"""

OFFER_FINGERPRINTS_SQL = f"""
SELECT id, sha256({_RECORD_TEXT_SQL}) AS fingerprint FROM offers
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH r AS (SELECT id, loaded_at, sha256({_RECORD_TEXT_SQL}) AS fingerprint FROM offers)
SELECT fingerprint, arg_min(id, (loaded_at, id)) AS first_id,
       list(id ORDER BY id) AS ids, count(*) AS copies
FROM r GROUP BY fingerprint HAVING count(*) > 1
"""

DEDUPE_OFFERS_SQL = """
SELECT id, name, price, brand, description, category, shop_id, listed_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY name, price, brand, description, category
                                   ORDER BY loaded_at, id) AS rn FROM offers)
WHERE rn = 1
"""

DUPLICATE_RATE_BY_SHOP_SQL = """
WITH r AS (SELECT shop_id, row_number() OVER (PARTITION BY name, price, brand, description, category
                                              ORDER BY loaded_at, id) AS rn FROM offers),
c AS (SELECT shop_id, count(*) AS offers, count(*) FILTER (WHERE rn > 1) AS copies
      FROM r GROUP BY shop_id)
SELECT s.shop_id, s.shop_name, coalesce(c.offers, 0) AS offers, coalesce(c.copies, 0) AS copies,
       CASE WHEN coalesce(c.offers, 0) = 0 THEN NULL ELSE c.copies / c.offers END AS copy_share
FROM shops s LEFT JOIN c ON s.shop_id = c.shop_id
"""
