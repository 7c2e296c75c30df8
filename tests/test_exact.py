"""Exact duplicates: first occurrences, listings, deduplication and the reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from sql_tables import duck
from dupelink.functions.fingerprints import digest
from dupelink.operators.exact import first_occurrence_pairs, keep_first
from dupelink.plans import exact, offers as offer_jobs, reports, titles as title_jobs

TABLES = ["offers", "titles", "offer_matches", "title_matches", "shops", "documents"]

ORACLES = [
    (exact.exact_title_duplicates, exact.EXACT_TITLE_DUPLICATES_SQL),
    (exact.exact_document_duplicates, exact.EXACT_DOCUMENT_DUPLICATES_SQL),
    (exact.dedupe_documents, exact.DEDUPE_DOCUMENTS_SQL),
    (exact.title_fingerprints, exact.TITLE_FINGERPRINTS_SQL),
    (exact.exact_offer_duplicates, exact.EXACT_OFFER_DUPLICATES_SQL),
    (exact.exact_offer_name_duplicates, exact.EXACT_OFFER_NAME_DUPLICATES_SQL),
    (exact.offer_fingerprints, exact.OFFER_FINGERPRINTS_SQL),
    (exact.exact_duplicate_groups, exact.EXACT_DUPLICATE_GROUPS_SQL),
    (exact.dedupe_offers, exact.DEDUPE_OFFERS_SQL),
    (exact.duplicate_rate_by_shop, exact.DUPLICATE_RATE_BY_SHOP_SQL),
    (offer_jobs.canonical_offer_labels, offer_jobs.CANONICAL_OFFER_LABELS_SQL),
    (offer_jobs.offer_label_checks, offer_jobs.OFFER_LABEL_CHECKS_SQL),
    (title_jobs.title_label_checks, title_jobs.TITLE_LABEL_CHECKS_SQL),
    (reports.late_offer_report, reports.LATE_OFFER_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def compare_with_sql(spark, tables, job, sql):
    con = duck(tables, TABLES)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = job(spark, tables).collect()
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert a == b


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_reference_sql_small(spark, small, job, sql):
    compare_with_sql(spark, small, job, sql)


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_reference_sql_odd(spark, odd, job, sql):
    compare_with_sql(spark, odd, job, sql)


def test_first_occurrence_by_order_column(spark):
    rows = [(7, "a"), (3, "a"), (5, "A"), (9, "a"), (4, "a "), (6, None), (8, None)]
    df = spark.createDataFrame(rows, "id long, t string")
    keyed = df.where(F.col("t").isNotNull()).select("id", digest(F.col("t")).alias("k"))
    got = sorted((r.lid, r.rid) for r in first_occurrence_pairs(keyed, "k", "id", order=[]).collect())
    assert got == [(3, 7), (3, 9)]


def test_first_occurrence_by_load_time(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 5, 1, 15), dt.datetime(2026, 1, 5, 1, 30)
    rows = [(7, t1, "a"), (3, t2, "a"), (9, t2, "a"), (1, t1, "b")]
    df = spark.createDataFrame(rows, "id long, loaded timestamp, t string").select(
        "id", "loaded", digest(F.col("t")).alias("k"))
    got = sorted((r.lid, r.rid) for r in first_occurrence_pairs(df, "k", "id", ["loaded"]).collect())
    assert got == [(7, 3), (7, 9)]


def test_dedupe_laws(spark, odd):
    offers = spark.read.parquet(f"{odd}/offers.parquet")
    once = exact.dedupe_offers_df(offers)
    twice = exact.dedupe_offers_df(once)
    assert sorted(r.id for r in once.collect()) == sorted(r.id for r in twice.collect())
    distinct = offers.select("name", "price", "brand", "description", "category").distinct().count()
    assert once.count() == distinct


def test_keep_first_keeps_null_keys(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, None)]
    df = spark.createDataFrame(rows, "id long, t string")
    kept = keep_first(df, digest(F.col("t")), ["id"], keep_null="t")
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]


def test_listing_law(spark, odd):
    titles = spark.read.parquet(f"{odd}/titles.parquet")
    non_null = titles.where(F.col("title").isNotNull())
    expected = non_null.count() - non_null.select("title").distinct().count()
    got = exact.exact_title_duplicates(spark, odd)
    assert got.count() == expected
    assert sorted(r.n for r in got.collect()) == list(range(expected))
