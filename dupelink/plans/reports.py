"""Operational reports on the offer table: lateness, distinct records, block sizes, hot names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.functions.fingerprints import record_identity
from dupelink.plans.matching import offer_block_report
from dupelink.sources.tables import offers

LATE_AFTER_HOURS = 24
QUANTILES = [0.5, 0.9, 0.99]


def late_offer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load day: rows loaded, rows more than a day late, rows without a listing
    time, and the largest delay in hours."""
    o = offers(spark, tables_dir).select("listed_at", "loaded_at")
    delay_hours = (F.unix_micros("loaded_at") - F.unix_micros("listed_at")) / 3.6e9
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return (o.groupBy(utc_day.alias("day"))
            .agg(F.count("*").alias("loaded"),
                 F.count_if(delay_hours > LATE_AFTER_HOURS).alias("late"),
                 F.count_if(F.col("listed_at").isNull()).alias("no_listed"),
                 F.max(delay_hours).alias("max_delay_hours")))


def approx_distinct_offer_records(spark: SparkSession, tables_dir: str,
                                  relative_error: float = 0.005) -> DataFrame:
    """Per shop and overall (``shop_id`` NULL): exact row count and a HyperLogLog++
    estimate of distinct five-field records."""
    o = offers(spark, tables_dir).select("shop_id", record_identity().alias("_k"))
    return (o.rollup("shop_id")
            .agg(F.count("*").alias("offers"),
                 F.approx_count_distinct("_k", relative_error).cast("double").alias("records_estimate")))


def approx_offer_block_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile (approximate, rank error at most 1/accuracy)
    and the exact maximum of product block sizes, keyed blocks only."""
    blocks = offer_block_report(offers(spark, tables_dir))
    sizes = blocks.where(F.col("block_key") != "").select("size")
    summary = sizes.agg(F.count("*").alias("blocks"),
                        F.percentile_approx("size", QUANTILES, accuracy).alias("qs"),
                        F.max("size").alias("top"))
    rows = F.explode(F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("size")) for i, q in enumerate(QUANTILES)],
        F.struct(F.lit(1.0).alias("q"), F.col("top").alias("size")))).alias("r")
    return (summary.where(F.col("blocks") > 0)
            .select("blocks", rows)
            .select(F.col("r.q").alias("q"), F.col("blocks").cast("long").alias("blocks"),
                    F.col("r.size").cast("long").alias("size")))


def approx_frequent_offer_names(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Names covering at least ``share`` of all offers, with their counts.

    Two passes, no shuffle of the names: a one-pass frequent-items sketch
    (Karp, Schenker and Papadimitriou) proposes at most ``2/share`` candidate
    names, then one scan counts exactly those candidates.
    """
    o = offers(spark, tables_dir).select("name")
    total = o.count()
    named = o.where(F.col("name").isNotNull())
    sketch = named.stat.freqItems(["name"], support=share / 2).first()
    candidates = [c for c in (sketch[0] if sketch else []) if c is not None]
    counted = (named.where(F.col("name").isin(candidates)).groupBy("name")
               .agg(F.count("*").alias("count_estimate")))
    return counted.where(F.col("count_estimate") >= F.lit(share * total))


# Reference SQL (DuckDB dialect) for the exact report above.

LATE_OFFER_REPORT_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS loaded,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(listed_at) > CAST(86400000000 AS BIGINT)) AS late,
       count(*) FILTER (WHERE listed_at IS NULL) AS no_listed,
       max((epoch_us(loaded_at) - epoch_us(listed_at)) / 3.6e9) AS max_delay_hours
FROM offers GROUP BY 1
"""
