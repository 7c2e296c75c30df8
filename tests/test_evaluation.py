"""Evaluation against labelled pairs, sweeps and learned settings."""

from pyspark.sql import functions as F

from dupelink.operators.evaluation import (best_threshold, evaluate_pairs, false_negatives,
                                           false_positives, threshold_sweep, true_positives)
from dupelink.plans import clusters, offers as offer_jobs, titles as title_jobs


def test_evaluation_case(spark):
    pred = spark.createDataFrame([(8, 9), (6, 7), (1, 2), (2, 4), (1, 4)], "lid long, rid long")
    truth = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (1, 4), (4, 2)], "lid long, rid long")
    row = evaluate_pairs(pred, truth).first()
    assert (row.reported, row.tp, row.fp, row.fn) == (5, 2, 3, 2)
    assert abs(row.recall - 0.5) < 1e-12 and abs(row.precision - 0.4) < 1e-12
    assert abs(row.f1 - 4 / 9) < 1e-12
    assert sorted(tuple(r) for r in true_positives(pred, truth).collect()) == [(1, 2), (1, 4)]
    assert len(false_positives(pred, truth).collect()) == 3
    assert sorted(tuple(r) for r in false_negatives(pred, truth).collect()) == [(1, 3), (4, 2)]


def test_empty_inputs_give_null_ratios(spark):
    empty = spark.createDataFrame([], "lid long, rid long")
    row = evaluate_pairs(empty, empty).first()
    assert (row.reported, row.tp, row.fp, row.fn) == (0, 0, 0, 0)
    assert row.recall is None and row.precision is None and row.f1 is None


def test_sweep_and_learned_threshold(spark):
    scored = spark.createDataFrame([(1, 2, 0.9), (1, 3, 0.6), (2, 3, 0.3), (4, 5, None)],
                                   "lid long, rid long, score double")
    truth = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "lid long, rid long")
    sweep = {r.threshold: r for r in threshold_sweep(scored, truth, [0.0, 0.5, 1.0]).collect()}
    assert (sweep[0.0].reported, sweep[0.0].tp, sweep[0.0].fn) == (3, 2, 1)
    assert (sweep[0.5].reported, sweep[0.5].tp, sweep[0.5].fp) == (2, 1, 1)
    assert sweep[1.0].f1 is None
    best = best_threshold(scored, truth).first()
    # F1 at 0.9: p=1, r=1/3 -> 0.5; at 0.6: p=1/2, r=1/3 -> 0.4; at 0.3: p=2/3, r=2/3 -> 2/3.
    assert best.threshold == 0.3 and abs(best.f1 - 2 / 3) < 1e-12


def test_sweep_laws(spark, small):
    evaluated = offer_jobs.evaluate_offer_matches(spark, small).first()
    sweep = {r.threshold: r for r in offer_jobs.offer_threshold_sweep(spark, small).collect()}
    assert len(sweep) == 11
    at = sweep[0.7]
    assert (at.reported, at.tp, at.fp, at.fn) == (evaluated.reported, evaluated.tp, evaluated.fp, evaluated.fn)
    reported = [sweep[k / 10].reported for k in range(11)]
    assert reported == sorted(reported, reverse=True)
    caps = {r.cap: r for r in offer_jobs.offer_block_cap_sweep(spark, small).collect()}
    assert (caps[100].reported, caps[100].tp) == (evaluated.reported, evaluated.tp)
    cands = [caps[c].candidates for c in sorted(caps)]
    assert cands == sorted(cands)
    learned = offer_jobs.learn_offer_threshold(spark, small).collect()
    if learned:
        assert all(learned[0].f1 >= (r.f1 or 0) - 1e-12 for r in sweep.values())
    t_eval = title_jobs.evaluate_title_matches(spark, small).first()
    t_sweep = {r.threshold: r for r in title_jobs.title_threshold_sweep(spark, small).collect()}
    assert (t_sweep[0.5].reported, t_sweep[0.5].tp) == (t_eval.reported, t_eval.tp)


def test_label_laws(spark, odd):
    labels = spark.read.parquet(f"{odd}/offer_matches.parquet")
    checks = offer_jobs.offer_label_checks(spark, odd)
    assert checks.agg(F.sum("copies")).first()[0] == labels.count()
    canon = offer_jobs.canonical_offer_labels(spark, odd)
    again = offer_jobs.canonical_labels(canon)
    assert sorted(map(tuple, canon.collect())) == sorted(map(tuple, again.collect()))
    evaluated = offer_jobs.evaluate_offer_matches(spark, odd).first()
    assert evaluated.tp + evaluated.fn == labels.distinct().count()
    missed = offer_jobs.missed_offer_matches(spark, odd)
    assert missed.count() == evaluated.fn
    assert {r.reason for r in missed.select("reason").distinct().collect()} <= {
        "reversed", "self", "unknown_id", "unkeyed", "different_key", "purged_block", "below_threshold"}


def test_cluster_evaluation_law(spark, small):
    fuzzy = offer_jobs.evaluate_offer_matches(spark, small).first()
    clustered = clusters.evaluate_offer_clusters(spark, small).first()
    assert clustered.tp >= fuzzy.tp
    sizes = clusters.offer_clusters(spark, small).groupBy("cluster_id").agg(F.first("size").alias("k"))
    assert clustered.reported == sizes.agg(F.sum(F.col("k") * (F.col("k") - 1) / 2)).first()[0]


def test_blocking_quality_counts(spark, small):
    row = offer_jobs.blocking_quality(spark, small).first()
    assert row.candidates == offer_jobs.offer_candidate_pairs(spark, small).count()
    assert row.offers == spark.read.parquet(f"{small}/offers.parquet").count()
    assert 0 <= row.covered <= row.labelled


def test_title_misses_and_candidates(spark, odd):
    evaluated = title_jobs.evaluate_title_matches(spark, odd).first()
    missed = title_jobs.missed_title_matches(spark, odd)
    assert missed.count() == evaluated.fn
    reasons = {r.reason for r in missed.select("reason").distinct().collect()}
    assert reasons <= {"reversed", "self", "unknown_id", "different_key", "purged_block", "below_threshold"}
    blocks = title_jobs.title_blocks(spark, odd)
    assert title_jobs.title_candidate_pairs(spark, odd).count() == blocks.agg(F.sum("pairs")).first()[0]
