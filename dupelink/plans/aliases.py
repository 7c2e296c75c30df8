"""Alias rules under test: how often each one fires, and what other rules would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.features import offer_key_from_clean
from dupelink.functions.rules import ALIASES, OFFER_THRESHOLD
from dupelink.functions.text import apply_aliases, normalize_text, rewriting_rules
from dupelink.plans.matching import keyed_offers, match_offers_df, offer_candidates, pin, rank_matches, threshold
from dupelink.sources.tables import offers, read_table


def rule_usage(offers_df: DataFrame, aliases: list[tuple[str, list[str]]] = ALIASES) -> DataFrame:
    """One row per rule: the names and brand fields it rewrites, and the keys that depend on it.

    Offers with equal texts are counted first and cleaned once.  Only a rule that
    rewrites a text can matter to its key, so each text is cleaned again just
    without each of those.
    """
    texts = (offers_df.select(normalize_text("name").alias("name"), normalize_text("brand").alias("brand"))
             .groupBy("name", "brand").agg(F.count(F.lit(1)).alias("offers")))
    fired = texts.withColumns({
        "in_name": rewriting_rules("name", aliases), "in_brand": rewriting_rules("brand", aliases),
        "clean_name": apply_aliases("name", aliases), "clean_brand": apply_aliases("brand", aliases)})
    keyed = pin(fired.where((F.size("in_name") > 0) | (F.size("in_brand") > 0)).select(
        "name", "brand", "offers", "in_name", "in_brand",
        offer_key_from_clean(F.col("clean_name"), F.col("clean_brand")).alias("key")))
    each = keyed.withColumn("rule_no", F.explode(F.array_union("in_name", "in_brand")))
    left_out = each.withColumns({
        "clean_name": apply_aliases("name", aliases, without=F.col("rule_no")),
        "clean_brand": apply_aliases("brand", aliases, without=F.col("rule_no"))})
    other_key = offer_key_from_clean(F.col("clean_name"), F.col("clean_brand"))
    counts = left_out.groupBy("rule_no").agg(
        F.sum(F.when(F.array_contains("in_name", F.col("rule_no")), F.col("offers"))).alias("names"),
        F.sum(F.when(F.array_contains("in_brand", F.col("rule_no")), F.col("offers"))).alias("brands"),
        F.sum(F.when(other_key != F.col("key"), F.col("offers"))).alias("keys"))
    rules = [(canonical, variant) for canonical, variants in aliases for variant in variants]
    table = offers_df.sparkSession.createDataFrame(
        [(number, *rule) for number, rule in enumerate(rules, 1)], "rule_no long, canonical string, variant string")
    return table.join(counts, "rule_no", "left").select(
        "rule_no", "canonical", "variant", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("names", "brands", "keys")])


def alias_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per built-in alias rule: offers whose name, brand field or product key it changes."""
    return rule_usage(offers(spark, tables_dir))


def alias_list(rules: DataFrame) -> list[tuple[str, list[str]]]:
    """A table of rules (``rule_no``, ``canonical``, ``variant``) as cleaning takes it.

    Rules are settings that people write, and every text passes all of them, so
    they become part of the query.  Rules with an empty or NULL side to find do nothing.
    """
    rows = (rules.where("variant != '' and canonical is not null")
            .orderBy("rule_no", "canonical", "variant").collect())
    return [(row["canonical"], [row["variant"]]) for row in rows]


def match_offers_own_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked offer matches with the user's table of alias rules in place of the built-in ones."""
    table = offers(spark, tables_dir)
    keyed = pin(keyed_offers(table, aliases=alias_list(read_table(spark, tables_dir, "alias_rules"))))
    return rank_matches(match_offers_df(table, keyed=keyed)).select("lid", "rid", "score", "rank")


def changed_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs that match under only one of two keyings of the same offers, and why.

    Both inputs hold ``id``, ``block_key`` and ``tokens``.  ``change`` is 'lost' or
    'gained'; ``cause`` is 'block_size' where the run without the pair has both
    offers in one block, which must then be too large, and 'key' otherwise.
    """
    runs = [(before, 1), (after, 2)]
    found = [threshold(offer_candidates(keyed, keyed=keyed), OFFER_THRESHOLD).withColumn("run", F.lit(run))
             for keyed, run in runs]
    changed = (found[0].unionByName(found[1]).groupBy("lid", "rid")
               .agg(F.bit_or("run").alias("run"), F.max("score").alias("score")).where("run < 3"))
    # The keys that a pair of one run has in the other.
    keys = before.select("id", "block_key", F.lit(2).alias("run")).unionByName(
        after.select("id", "block_key", F.lit(1).alias("run")))
    sides = (changed.join(keys.toDF("lid", "l_key", "run"), ["lid", "run"])
             .join(keys.toDF("rid", "r_key", "run"), ["rid", "run"]))
    together = (F.col("l_key") == F.col("r_key")) & (F.col("l_key") != "")
    return sides.select("lid", "rid", F.when(F.col("run") == 1, "lost").otherwise("gained").alias("change"),
                        "score", F.when(together, "block_size").otherwise("key").alias("cause"))


def offer_match_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer matches lost and gained when the user's alias rules replace the built-in ones."""
    table = offers(spark, tables_dir)
    own = alias_list(read_table(spark, tables_dir, "alias_rules"))
    return changed_matches(pin(keyed_offers(table)), pin(keyed_offers(table, aliases=own)))
