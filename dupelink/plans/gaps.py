"""Offers with missing fields, completed from the offers that match them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.rules import OFFER_THRESHOLD
from dupelink.plans.matching import offer_candidates, threshold
from dupelink.sources.feeds import MISSING_MARKERS
from dupelink.sources.tables import offers

FILLED = ["brand", "description", "category"]


def missing_fields(fields: list[str]) -> Column:
    """Names of the fields that are NULL or hold a text that stands for a missing value."""
    return F.array_compact(F.array(*[
        F.when(F.col(f).isNull() | F.col(f).isin(*MISSING_MARKERS), F.lit(f)) for f in fields]))


def best_givers(matches: DataFrame) -> DataFrame:
    """``id``, ``field`` and ``giver``: the best match that has a field which the offer lacks.

    ``matches`` has ``lid``, ``rid``, ``score`` and both sides' missing fields, ``l_gaps`` and
    ``r_gaps``; where these are NULL, the offer neither gives nor takes.  Equal scores go to
    the smaller id.
    """
    sides = [matches.select(F.col(f"{a}id").alias("id"), F.col(f"{b}id").alias("giver"), "score",
                            F.explode(F.array_except(f"{a}_gaps", f"{b}_gaps")).alias("field")) for a, b in ("lr", "rl")]
    best = F.min(F.struct((-F.col("score")).alias("worse"), "giver"))
    return (sides[0].unionByName(sides[1]).groupBy("id", "field").agg(best.alias("best"))
            .select("id", "field", "best.giver"))


def fill_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All offers; missing brands, descriptions and categories come from the best match that has one.

    ``brand_from``, ``description_from`` and ``category_from`` name the offer that gave the
    value.  Filled values are not passed on, and offers without a name take no part.
    """
    table = offers(spark, tables_dir)
    gaps = F.when(F.col("name").isNotNull(), missing_fields(FILLED))
    scored = offer_candidates(table.withColumn("gaps", gaps), carry=["gaps"])
    givers = best_givers(threshold(scored, OFFER_THRESHOLD, keep_all=True))
    value = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in FILLED])
    found = (givers.join(table.select(F.col("id").alias("giver"), *FILLED), "giver")
             .select("id", "field", "giver", value.alias("value"))
             .groupBy("id").pivot("field", FILLED).agg(F.first("value").alias("value"), F.first("giver").alias("from")))
    columns = [F.coalesce(f"{c}_value", c).alias(c) if c in FILLED else F.col(c) for c in table.columns]
    return table.join(found, "id", "left").select(*columns, *[f"{f}_from" for f in FILLED])
