"""One key that holds a third of all rows is split among tasks in the joins that meet it."""

import pytest
from pyspark.sql import functions as F

from dupelink.operators.blocking import kept_members
from dupelink.operators.components import _large_star
from dupelink.operators.exact import first_occurrence_pairs

# Joins always shuffle, and a few kilobytes already count as a skewed partition.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def rows(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 20_000).cast("string"))
    yield spark.range(0, 90_000, 1, 8).select("id", key.alias("key"))
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_pairs_split_a_hot_value(rows):
    assert "skew=true" in _final_plan(first_occurrence_pairs(rows, "key", "id", []))


def test_oversized_blocks_are_split(rows):
    assert "skew=true" in _final_plan(kept_members(rows, "key", 100))


def test_components_split_a_node_of_high_degree(rows):
    edges = rows.select((F.col("id") + 100_000).alias("u"),
                        F.when(F.col("key") == "hot", 1).otherwise(F.col("id") + 2).cast("long").alias("v"))
    hub_in_the_middle = edges.unionByName(rows.sparkSession.createDataFrame([(1, 0)], "u long, v long"))
    assert "skew=true" in _final_plan(_large_star(hub_in_the_middle))
