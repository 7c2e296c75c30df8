"""Title matching jobs: matches, evaluation, blocks, sweeps and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.rules import BLOCK_CAP, TITLE_THRESHOLD
from dupelink.functions.similarity import braun_blanquet
from dupelink.operators.blocking import block_sizes
from dupelink.operators.components import connected_components
from dupelink.operators.evaluation import (best_threshold, evaluate_pairs, false_negatives,
                                           label_checks, threshold_sweep)
from dupelink.plans.matching import (NULL_KEY_SENTINEL, keyed_titles, match_titles_df, pin,
                                     rank_matches, scored_candidates, threshold, title_block_report,
                                     title_candidates)
from dupelink.sources.tables import title_labels, titles

SWEEP_THRESHOLDS = [k / 10 for k in range(11)]


def match_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked title matches ``lid, rid, score, rank`` (score >= 0.5, blocks < 100)."""
    matches = match_titles_df(titles(spark, tables_dir))
    return rank_matches(matches).select("lid", "rid", "score", "rank")


def evaluate_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts, recall, precision and F1 of title matching against the labels."""
    return evaluate_pairs(match_titles_df(titles(spark, tables_dir)), title_labels(spark, tables_dir))


def title_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title block (the NULL key included): size, kept and the pairs it yields."""
    return title_block_report(titles(spark, tables_dir), BLOCK_CAP).select(
        "block_key", "size", "kept", "pairs")


def title_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title-matching metrics at thresholds 0.0, 0.1, ..., 1.0."""
    scored = title_candidates(titles(spark, tables_dir)).select("lid", "rid", "score")
    return threshold_sweep(scored, title_labels(spark, tables_dir), SWEEP_THRESHOLDS)


def learn_title_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate score that, used as threshold, gives title matching its best F1."""
    scored = title_candidates(titles(spark, tables_dir)).select("lid", "rid", "score")
    return best_threshold(scored, title_labels(spark, tables_dir))


def title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, cluster_id, size``: connected components of the title matches."""
    t = titles(spark, tables_dir)
    return connected_components(t.select("id"), match_titles_df(t).select("lid", "rid"))



def title_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of titles sharing a kept block (the NULL-key block included):
    ``lid < rid`` and their ``block_key`` (NULL for the NULL-key block)."""
    keyed = pin(keyed_titles(titles(spark, tables_dir)))
    pairs = scored_candidates(keyed, "join_key", BLOCK_CAP)
    return pairs.select("lid", "rid", F.when(F.col("block_key") != NULL_KEY_SENTINEL,
                                             F.col("block_key")).alias("block_key"))


def missed_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled title pair the title matcher missed, with the first reason that
    applies and the pair's score (NULL for unknown ids or two empty token sets)."""
    t = titles(spark, tables_dir)
    keyed = pin(keyed_titles(t))
    matches = threshold(scored_candidates(keyed, "join_key", BLOCK_CAP), TITLE_THRESHOLD)
    missed = false_negatives(matches, title_labels(spark, tables_dir))
    info = keyed.join(pin(block_sizes(keyed, "join_key")), "join_key").select("id", "join_key", "tokens", "size")
    left = info.select(*[F.col(c).alias(f"l_{c}") for c in info.columns])
    right = info.select(*[F.col(c).alias(f"r_{c}") for c in info.columns])
    sides = (missed.join(left, F.col("lid") == F.col("l_id"), "left")
             .join(right, F.col("rid") == F.col("r_id"), "left"))
    reason = (F.when(F.col("lid") > F.col("rid"), "reversed")
              .when(F.col("lid") == F.col("rid"), "self")
              .when(F.col("l_id").isNull() | F.col("r_id").isNull(), "unknown_id")
              .when(F.col("l_join_key") != F.col("r_join_key"), "different_key")
              .when(F.col("l_size") >= BLOCK_CAP, "purged_block")
              .otherwise("below_threshold"))
    both = F.col("l_id").isNotNull() & F.col("r_id").isNotNull()
    return sides.select("lid", "rid", reason.alias("reason"),
                        F.when(both, braun_blanquet(F.col("l_tokens"), F.col("r_tokens"))).alias("score"))


def title_label_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct labelled title pair: copies, reversed, self, whether both ids exist, mirrored.

    The same checks as for offer labels, so that a labelling problem (a pair
    entered twice or both ways round, a pair of one title with itself, an id
    that no longer exists) is visible before it distorts the title metrics.
    """
    return label_checks(title_labels(spark, tables_dir), titles(spark, tables_dir).select("id"))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) for the label checks above.
TITLE_LABEL_CHECKS_SQL = """
WITH p AS (SELECT lid, rid, count(*) AS copies FROM title_matches GROUP BY lid, rid)
SELECT p.lid, p.rid, p.copies, p.lid > p.rid AS reversed, p.lid = p.rid AS self,
       EXISTS (SELECT 1 FROM titles t WHERE t.id = p.lid) AS lid_known,
       EXISTS (SELECT 1 FROM titles t WHERE t.id = p.rid) AS rid_known,
       EXISTS (SELECT 1 FROM p q WHERE q.lid = p.rid AND q.rid = p.lid) AS mirrored
FROM p
"""
