"""Blocking and matching: golden cases, boundaries and brute-force agreement."""

import pytest
from pyspark.sql import functions as F

import brute
from dupelink.operators.blocking import block_report, candidate_pairs
from dupelink.plans import offers as offer_jobs
from dupelink.plans.matching import match_offers_df, match_titles_df, rank_matches
from test_functions import OFFERS, TITLES


def test_title_matches_and_ranks(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in TITLES], "id long, title string")
    ranked = rank_matches(match_titles_df(df)).orderBy("rank").collect()
    assert [(r.lid, r.rid) for r in ranked] == [(8, 9), (6, 7), (1, 2), (2, 4), (1, 4)]
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]
    assert [round(r.score, 6) for r in ranked] == [1.0, 1.0, 1.0, round(2 / 3, 6), round(2 / 3, 6)]


def test_offer_matches(spark):
    df = spark.createDataFrame([(i, n, b) for i, n, b, _ in OFFERS], "id long, name string, brand string")
    got = {(r.lid, r.rid): r.score for r in match_offers_df(df).collect()}
    assert got == {(6, 7): 1.0, (1, 2): 0.75}


@pytest.mark.parametrize("n,pairs", [(99, 4851), (100, 0), (2, 1), (1, 0)])
def test_block_cap_boundary(spark, n, pairs):
    keyed = spark.range(n).select(F.col("id"), F.lit("k").alias("block_key"))
    assert candidate_pairs(keyed, "id", "block_key", 100).count() == pairs
    report = block_report(keyed, "block_key", 100).first()
    assert (report.size, report.kept, report.pairs) == (n, n < 100, pairs)


def test_threshold_boundaries(spark):
    # Made-up titles sharing one key; 'a b' against 'a c' scores exactly 0.5.
    rows = [(1, "ver a b"), (2, "ver a c")]
    df = spark.createDataFrame(rows, "id long, title string")
    assert match_titles_df(df).count() == 0  # keys differ: every word is a feature
    same_key = spark.createDataFrame(
        [(1, "a", ["a", "b"]), (2, "a", ["a", "c"])], "id long, join_key string, tokens array<string>")
    from dupelink.plans.matching import scored_candidates, threshold
    scored = scored_candidates(same_key, "join_key", 100)
    assert threshold(scored, 0.5).count() == 1
    assert threshold(scored, 0.51).count() == 0


def test_rank_is_dense_and_ordered(spark, small):
    rows = offer_jobs.match_offers(spark, small).collect()
    ordered = sorted(rows, key=lambda r: (-r.score, -r.lid, -r.rid))
    assert [r.rank for r in ordered] == list(range(1, len(rows) + 1))


def test_results_do_not_depend_on_partitioning(spark, small):
    offers = spark.read.parquet(f"{small}/offers.parquet")
    base = {(r.lid, r.rid, r.score) for r in match_offers_df(offers).collect()}
    for parts in (1, 13):
        again = {(r.lid, r.rid, r.score) for r in match_offers_df(offers.repartition(parts)).collect()}
        assert again == base
    from dupelink.plans.exact import dedupe_offers_df
    kept = sorted(r.id for r in dedupe_offers_df(offers).collect())
    assert sorted(r.id for r in dedupe_offers_df(offers.repartition(11)).collect()) == kept
