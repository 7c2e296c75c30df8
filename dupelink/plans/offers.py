"""Offer matching jobs: matches, blocks, candidates, evaluation, sweeps and reports.

The keyed offers table (id, key, tokens and any carried columns) is built
once per job and checkpointed; everything else is joins and aggregations on
it.  Columns a report needs from both sides of a pair (shop, price, name)
ride along through the pairing join, so no pair is joined back to the
offers table afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dupelink.functions.fingerprints import record_identity
from dupelink.functions.rules import BLOCK_CAP, OFFER_THRESHOLD
from dupelink.functions.similarity import braun_blanquet
from dupelink.operators.blocking import block_sizes
from dupelink.operators.evaluation import (best_threshold, cap_sweep, evaluate_pairs,
                                           false_negatives, false_positives, label_checks,
                                           threshold_sweep, true_positives)
from dupelink.operators.exact import first_occurrence_pairs
from dupelink.plans.exact import dedupe_offers_df
from dupelink.plans.matching import (keyed_offers, match_offers_df, offer_block_report,
                                     offer_candidates, pin, rank_matches, threshold)
from dupelink.sources.tables import offer_labels, offers

SWEEP_THRESHOLDS = [k / 10 for k in range(11)]
SWEEP_CAPS = [10, 20, 50, 100, 200, 500, 1000]
NEW_OFFER_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


# ------------------------------------------------------------------ matches

def match_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked offer matches ``lid, rid, score, rank`` (score >= 0.7, blocks < 100)."""
    matches = match_offers_df(offers(spark, tables_dir))
    return rank_matches(matches).select("lid", "rid", "score", "rank")


def evaluate_offer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts, recall, precision and F1 of offer matching against the labels."""
    return evaluate_pairs(match_offers_df(offers(spark, tables_dir)), offer_labels(spark, tables_dir))


def match_new_offers(spark: SparkSession, tables_dir: str,
                     cutoff: dt.datetime = NEW_OFFER_CUTOFF) -> DataFrame:
    """Offer matches (over the whole table) in which at least one offer was loaded at or after ``cutoff``."""
    o = offers(spark, tables_dir).withColumn("fresh", F.col("loaded_at") >= F.lit(cutoff))
    scored = offer_candidates(o, carry=["fresh"])
    return (threshold(scored, OFFER_THRESHOLD, keep_all=True)
            .where(F.col("l_fresh") | F.col("r_fresh")).select("lid", "rid", "score"))


def cross_shop_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose two offers come from different shops, with each side's shop."""
    scored = offer_candidates(offers(spark, tables_dir), carry=["shop_id"])
    return (threshold(scored, OFFER_THRESHOLD, keep_all=True)
            .where(F.col("l_shop_id") != F.col("r_shop_id"))
            .select("lid", "rid", "score", F.col("l_shop_id").alias("lid_shop"),
                    F.col("r_shop_id").alias("rid_shop")))


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose two prices differ by more than a quarter (or one is 0 and the other not)."""
    scored = offer_candidates(offers(spark, tables_dir), carry=["price"])
    m = threshold(scored, OFFER_THRESHOLD, keep_all=True)
    lp, rp = F.col("l_price"), F.col("r_price")
    lo, hi = F.least(lp, rp), F.greatest(lp, rp)
    priced = lp.isNotNull() & rp.isNotNull() & ~F.isnan(lp) & ~F.isnan(rp)
    conflict = (hi > lo * 1.25) | ((lo == 0) & (hi > 0))
    return m.where(priced & conflict).select(
        "lid", "rid", lp.alias("lid_price"), rp.alias("rid_price"),
        F.when(lo != 0, hi / lo).alias("ratio"))


def match_review_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked match with name, brand and price of both offers side by side."""
    sides = ["name", "brand", "price"]
    scored = offer_candidates(offers(spark, tables_dir), carry=sides)
    m = threshold(scored, OFFER_THRESHOLD, keep_all=True).select(
        "lid", "rid", "score", *[F.col(f"{s}_{c}") for c in sides for s in ("l", "r")])
    ranked = rank_matches(m)
    return ranked.select("lid", "rid", "score", "rank",
                         *[F.col(f"{s}_{c}").alias(f"{s}id_{c}") for c in sides for s in ("l", "r")])


def exact_then_fuzzy_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies (paired with their kept row) and fuzzy matches among the kept rows.

    Keys, blocks and the cap of the fuzzy step are computed over the
    deduplicated rows only.
    """
    o = offers(spark, tables_dir)
    keyed = o.select("id", "loaded_at", record_identity().alias("_k"))
    exact = first_occurrence_pairs(keyed, "_k", "id", order=["loaded_at"]).select(
        F.least("lid", "rid").alias("lid"), F.greatest("lid", "rid").alias("rid"),
        F.lit("exact").alias("kind"), F.lit(None).cast("double").alias("score"))
    fuzzy = match_offers_df(dedupe_offers_df(o)).select(
        "lid", "rid", F.lit("fuzzy").alias("kind"), "score")
    return exact.unionByName(fuzzy)


# ------------------------------------------------------------------- blocks

def offer_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product block ('' included): size, kept and the pairs it yields."""
    return offer_block_report(offers(spark, tables_dir), BLOCK_CAP).select(
        "block_key", "size", "kept", "pairs")


def block_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block size: number of blocks, offers in them, pairs they yield, kept or not."""
    blocks = offer_block_report(offers(spark, tables_dir), BLOCK_CAP).where(F.col("block_key") != "")
    per_size = blocks.groupBy("size").agg(F.count("*").alias("blocks"), F.sum("pairs").alias("pairs"))
    return per_size.select("size", "blocks", (F.col("size") * F.col("blocks")).alias("offers"),
                           F.col("pairs").cast("long").alias("pairs"),
                           (F.col("size") < BLOCK_CAP).alias("kept"))


def hot_offer_blocks(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` largest product blocks with their share of all offers."""
    o = offers(spark, tables_dir)
    total = o.count()
    blocks = offer_block_report(o, BLOCK_CAP).where(F.col("block_key") != "")
    largest = blocks.orderBy(F.col("size").desc(), F.col("block_key").asc()).limit(top)
    order = Window.orderBy(F.col("size").desc(), F.col("block_key").asc())
    return largest.select(
        F.row_number().over(order).cast("long").alias("rank"), "block_key", "size",
        (F.col("size") / F.lit(float(total))).alias("share"), "kept")


# --------------------------------------------------------------- candidates

def offer_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of offers sharing a kept block: ``lid < rid`` and their key."""
    return offer_candidates(offers(spark, tables_dir)).select("lid", "rid", "block_key")


def offer_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate pair with its score, before any threshold."""
    return offer_candidates(offers(spark, tables_dir)).select("lid", "rid", "score")


def _offer_info(keyed: DataFrame) -> DataFrame:
    """id, block_key, tokens and the size of the offer's block."""
    return keyed.join(pin(block_sizes(keyed, "block_key")), "block_key").select(
        "id", "block_key", "tokens", "size")


def _pair_sides(pairs: DataFrame, info: DataFrame) -> DataFrame:
    left = info.select(*[F.col(c).alias(f"l_{c}") for c in info.columns])
    right = info.select(*[F.col(c).alias(f"r_{c}") for c in info.columns])
    return (pairs.join(left, F.col("lid") == F.col("l_id"), "left")
            .join(right, F.col("rid") == F.col("r_id"), "left"))


def score_labelled_offer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct labelled pair with its name score and whether blocking compares it."""
    keyed = pin(keyed_offers(offers(spark, tables_dir)))
    labels = offer_labels(spark, tables_dir).distinct()
    sides = _pair_sides(labels, _offer_info(keyed))
    both = F.col("l_id").isNotNull() & F.col("r_id").isNotNull()
    same = (both & (F.col("l_block_key") == F.col("r_block_key")) & (F.col("l_block_key") != "")
            & (F.col("l_size") < BLOCK_CAP))
    return sides.select("lid", "rid",
                        F.when(both, braun_blanquet(F.col("l_tokens"), F.col("r_tokens"))).alias("score"),
                        F.coalesce(same, F.lit(False)).alias("same_block"))


# --------------------------------------------------------------- evaluation

def offer_true_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return true_positives(match_offers_df(offers(spark, tables_dir)), offer_labels(spark, tables_dir))


def offer_false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return false_positives(match_offers_df(offers(spark, tables_dir)), offer_labels(spark, tables_dir))


def offer_false_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return false_negatives(match_offers_df(offers(spark, tables_dir)), offer_labels(spark, tables_dir))


def offer_label_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct labelled pair: copies, reversed, self, whether both ids exist, mirrored."""
    return label_checks(offer_labels(spark, tables_dir), offers(spark, tables_dir).select("id"))


def canonical_labels(labels: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different ids, smaller id first."""
    return (labels.where(F.col("lid") != F.col("rid"))
            .select(F.least("lid", "rid").alias("lid"), F.greatest("lid", "rid").alias("rid"))
            .distinct())


def canonical_offer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_labels(offer_labels(spark, tables_dir))


def offer_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer-matching metrics at thresholds 0.0, 0.1, ..., 1.0."""
    scored = offer_candidates(offers(spark, tables_dir)).select("lid", "rid", "score")
    return threshold_sweep(scored, offer_labels(spark, tables_dir), SWEEP_THRESHOLDS)


def learn_offer_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate score that, used as threshold, gives offer matching its best F1."""
    scored = offer_candidates(offers(spark, tables_dir)).select("lid", "rid", "score")
    return best_threshold(scored, offer_labels(spark, tables_dir))


def offer_block_cap_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer-matching metrics at threshold 0.7 under block caps 10 to 1000."""
    keyed = pin(keyed_offers(offers(spark, tables_dir)))
    labels = offer_labels(spark, tables_dir)
    sizes = pin(block_sizes(keyed.where("block_key != ''")).where(F.col("size") < max(SWEEP_CAPS)))
    matched = threshold(offer_candidates(keyed, cap=max(SWEEP_CAPS), keyed=keyed), OFFER_THRESHOLD, keep_all=True)
    confirmed = labelled_matches(keyed, labels, OFFER_THRESHOLD).join(sizes, "block_key")
    return cap_sweep(matched.select("size"), confirmed.select("size"), labels, sizes, SWEEP_CAPS)


def labelled_matches(keyed: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """``lid, rid, block_key`` of the labelled pairs that matching finds where no block is dropped.

    The offers are joined to the labels, so the work doesn't depend on the number of matches.
    Most labels have two keys: only offers of the others are fetched with their words.
    """
    usable = keyed.where("block_key != ''")
    hashes = usable.select("id", F.xxhash64("block_key").alias("hash"))
    alike = pin(labels.where("lid < rid").distinct().join(hashes.toDF("lid", "l_hash"), "lid")
                .join(hashes.toDF("rid", "r_hash"), "rid").where("l_hash = r_hash").select("lid", "rid"))
    ids = alike.select(F.explode(F.array("lid", "rid")).alias("id"))
    wanted = pin(usable.select("id", "block_key", "tokens").join(ids, "id", "left_semi"))
    pairs = alike.join(wanted.toDF("lid", "l_key", "l_tokens"), "lid").join(wanted.toDF("rid", "r_key", "r_tokens"), "rid")
    score = braun_blanquet(F.col("l_tokens"), F.col("r_tokens"))
    return pairs.where((F.col("l_key") == F.col("r_key")) & (score >= least)).select(
        "lid", "rid", F.col("l_key").alias("block_key"))


def learn_offer_block_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cap of the block-cap sweep with the best F1, ties to the smaller cap."""
    sweep = offer_block_cap_sweep(spark, tables_dir).where(F.col("f1").isNotNull())
    best = Window.orderBy(F.col("f1").desc(), F.col("cap").asc())
    return sweep.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


def blocking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs completeness and reduction ratio of product blocking.

    All counts come from one tagged union and one global aggregate.
    """
    o = offers(spark, tables_dir)
    keyed = pin(keyed_offers(o))
    cands = offer_candidates(o, keyed=keyed).select("lid", "rid")
    ids = keyed.select("id")
    canon = (canonical_labels(offer_labels(spark, tables_dir))
             .join(ids.withColumnRenamed("id", "lid"), "lid", "left_semi")
             .join(ids.withColumnRenamed("id", "rid"), "rid", "left_semi"))
    covered = canon.join(cands.withColumn("covered", F.lit(True)), ["lid", "rid"], "left")
    tagged = (ids.select(F.lit("o").alias("kind"), F.lit(False).alias("covered"))
              .unionByName(covered.select(F.lit("l").alias("kind"),
                                          F.coalesce("covered", F.lit(False)).alias("covered")))
              .unionByName(cands.select(F.lit("c").alias("kind"), F.lit(False).alias("covered"))))
    counts = tagged.agg(F.count_if(F.col("kind") == "o").alias("offers"),
                        F.count_if(F.col("kind") == "l").alias("labelled"),
                        F.count_if((F.col("kind") == "l") & F.col("covered")).alias("covered"),
                        F.count_if(F.col("kind") == "c").alias("candidates"))
    n = F.col("offers").cast("double")
    all_pairs = n * (n - 1) / 2
    return counts.select(
        "offers", "labelled", "covered",
        F.try_divide(F.col("covered").cast("double"), F.col("labelled").cast("double")).alias("pairs_completeness"),
        "candidates",
        F.when(F.col("offers") >= 2, 1 - F.col("candidates") / all_pairs).alias("reduction_ratio"))


def missed_offer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled pair the matcher missed, with the first reason that applies and its score."""
    o = offers(spark, tables_dir)
    keyed = pin(keyed_offers(o))
    matches = match_offers_df(o, keyed=keyed)
    missed = false_negatives(matches, offer_labels(spark, tables_dir))
    sides = _pair_sides(missed, _offer_info(keyed))
    lk, rk = F.col("l_block_key"), F.col("r_block_key")
    reason = (F.when(F.col("lid") > F.col("rid"), "reversed")
              .when(F.col("lid") == F.col("rid"), "self")
              .when(F.col("l_id").isNull() | F.col("r_id").isNull(), "unknown_id")
              .when((lk == "") | (rk == ""), "unkeyed")
              .when(lk != rk, "different_key")
              .when(F.col("l_size") >= BLOCK_CAP, "purged_block")
              .otherwise("below_threshold"))
    both = F.col("l_id").isNotNull() & F.col("r_id").isNotNull()
    return sides.select("lid", "rid", reason.alias("reason"),
                        F.when(both, braun_blanquet(F.col("l_tokens"), F.col("r_tokens"))).alias("score"))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the label queries above return.

CANONICAL_OFFER_LABELS_SQL = """
SELECT DISTINCT least(lid, rid) AS lid, greatest(lid, rid) AS rid
FROM offer_matches WHERE lid <> rid
"""

OFFER_LABEL_CHECKS_SQL = """
WITH p AS (SELECT lid, rid, count(*) AS copies FROM offer_matches GROUP BY lid, rid)
SELECT p.lid, p.rid, p.copies, p.lid > p.rid AS reversed, p.lid = p.rid AS self,
       EXISTS (SELECT 1 FROM offers o WHERE o.id = p.lid) AS lid_known,
       EXISTS (SELECT 1 FROM offers o WHERE o.id = p.rid) AS rid_known,
       EXISTS (SELECT 1 FROM p q WHERE q.lid = p.rid AND q.rid = p.lid) AS mirrored
FROM p
"""
