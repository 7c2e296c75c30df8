"""MinHash near duplicates and approximate reports against exact answers."""

import collections
import math
import random

from pyspark.sql import functions as F

import brute
from dupelink.plans import reports


def test_approximate_reports_within_bounds(spark, medium):
    offers = spark.read.parquet(f"{medium}/offers.parquet")
    n = offers.count()
    fields = ["name", "price", "brand", "description", "category"]
    exact = {r.shop_id: r["count"] for r in offers.select("shop_id", *fields).distinct()
             .groupBy("shop_id").count().collect()}
    distinct_all = offers.select("name", "price", "brand", "description", "category").distinct().count()
    for r in reports.approx_distinct_offer_records(spark, medium).collect():
        want = distinct_all if r.shop_id is None else exact[r.shop_id]
        assert abs(r.records_estimate - want) <= 0.02 * want
    frequent = {r.name: r.count_estimate for r in reports.approx_frequent_offer_names(spark, medium).collect()}
    true_counts = {r.name: r["count"] for r in offers.where(F.col("name").isNotNull())
                   .groupBy("name").count().collect()}
    assert {k for k, v in true_counts.items() if v >= 0.01 * n} <= set(frequent)
    assert all(true_counts[k] >= 0.005 * n and abs(v - true_counts[k]) <= 0.001 * n
               for k, v in frequent.items())


def test_block_quantiles(spark, small):
    from dupelink.plans.offers import offer_blocks
    sizes = sorted(r.size for r in offer_blocks(spark, small).where(F.col("block_key") != "").collect())
    m = len(sizes)
    for r in reports.approx_offer_block_quantiles(spark, small).collect():
        assert r.blocks == m
        if r.q == 1.0:
            assert r.size == sizes[-1]
        else:
            target = math.ceil(r.q * m)
            ok = [sizes[j - 1] for j in range(1, m + 1) if abs(j - target) <= 0.01 * m]
            assert r.size in ok
