"""Links from new products in the shops' feeds to the offers that already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.rules import OFFER_THRESHOLD
from dupelink.plans.complete import rare_words, same_word_groups, scored_groups
from dupelink.plans.feeds import merge_feeds_into_offers
from dupelink.plans.matching import keyed_offers, pin
from dupelink.sources.tables import offers


def best_links(new: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``id, offer_id, score, matches`` for every row of ``new``, matched or not.

    Both tables have ``id``, ``block_key`` and ``tokens``, and share no id.  Rows
    match when they have the same key, not '', and score ``least`` or more; no
    block is too large.  Equal scores go to the smaller id.
    """
    new = pin(new.withColumnRenamed("block_key", "join_key"))
    keyed = new.where("join_key != ''")
    known = (known.withColumnRenamed("block_key", "join_key")
             .join(keyed.select("join_key").distinct(), "join_key", "left_semi"))
    new_groups, known_groups = (same_word_groups(x).where(F.size("tokens") > 0) for x in (keyed, known))
    groups = pin(new_groups.withColumn("is_new", F.lit(True))
                 .unionByName(known_groups.withColumn("is_new", F.lit(False))))
    rows = pin(rare_words(groups, least))
    found = scored_groups(rows.where("is_new"), rows.where("not is_new"), least)
    best = found.groupBy("group_a").agg(
        F.min(F.struct((-F.col("score")).alias("worse"), F.col("group_b").alias("offer_id"))).alias("first"),
        F.sum("members_b").alias("matches"))
    linked = pin(groups.where("is_new").join(best, F.col("group") == F.col("group_a"))
                 .select("join_key", "tokens", "first", "matches"))
    return new.join(linked, ["join_key", "tokens"], "left").select(
        "id", F.col("first.offer_id").alias("offer_id"), (-F.col("first.worse")).alias("score"),
        F.coalesce("matches", F.lit(0)).alias("matches"))


def link_feeds_to_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product that only the feeds have, with its best match among the offers."""
    known = offers(spark, tables_dir)
    new = merge_feeds_into_offers(spark, tables_dir).join(known.select("id"), "id", "left_anti")
    return best_links(keyed_offers(new), pin(keyed_offers(known)), OFFER_THRESHOLD)
