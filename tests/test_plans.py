"""Plan shapes: no Python in the matching path, no Cartesian products, pushdown and pruning."""

from pyspark.sql import functions as F

from dupelink.operators.exact import group_heads
from dupelink.plans import exact, offers as offer_jobs
from dupelink.plans.matching import keyed_offers, match_offers_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_plan_has_no_python_and_no_cartesian(spark, small):
    plan = _plan(match_offers_df(spark.read.parquet(f"{small}/offers.parquet")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_cleaning_runs_once_per_row(spark, small):
    keyed = keyed_offers(spark.read.parquet(f"{small}/offers.parquet"))
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    # The alias fold appears once for the name and once for the brand field.
    assert plan.count("aggregate(") == 2


def test_filter_reaches_the_scan(spark, small):
    df = spark.read.parquet(f"{small}/offers.parquet").where(F.col("shop_id") == 3).select("id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(shop_id), EqualTo(shop_id,3)]" in plan


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_exact_pairs_hash_aggregate_digests_once(spark, small):
    offers = spark.read.parquet(f"{small}/offers.parquet")
    # First occurrences are found and pinned before the listing is joined.
    heads = _formatted(group_heads(offers.select("id", "loaded_at", F.col("name").alias("key")), "key", ["loaded_at"], "id"))
    assert "HashAggregate" in heads and "SortAggregate" not in heads
    plan = _formatted(exact.exact_record_pairs(offers))
    assert "SortAggregate" not in plan
    # The keyed rows are pinned, so the digest is not recomputed by this plan.
    assert "sha2(" not in plan


def test_evaluation_is_one_grouping(spark, small):
    plan = _plan(offer_jobs.offer_label_checks(spark, small))
    assert "CartesianProduct" not in plan


def test_cap_sweep_counts_matches_without_shuffling_them(spark, small):
    lines = _plan(offer_jobs.offer_block_cap_sweep(spark, small)).splitlines()
    # The join that makes the pairs compares ids; its rows go straight into a count.
    at = next(i for i, line in enumerate(lines) if "(lid#" in line and "< rid#" in line and "Join" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = []
    for line in reversed(lines[:at]):
        if depth(line) < depth(above[-1] if above else lines[at]):
            above.append(line)
    first = next(line for line in above if "Exchange" in line or "Aggregate" in line)
    assert "Aggregate(keys=[], functions=[partial_count" in first
