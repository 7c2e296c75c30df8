"""Job settings, own alias rules and second tables, from the command line where a user would."""

import pytest
from dupelink.functions.rules import ALIASES
from dupelink.plans import aliases


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_built_in_rules_as_a_table_give_the_usual_matches(spark, small, tmp_path):
    from dupelink.plans import offers
    table = spark.read.parquet(f"{small}/offers.parquet")
    table.write.parquet(f"{tmp_path}/offers.parquet")
    rules = [(c, v) for c, variants in ALIASES for v in variants]
    spark.createDataFrame([(n, *rule) for n, rule in enumerate(rules)], "rule_no long, canonical string, variant string") \
        .write.parquet(f"{tmp_path}/alias_rules.parquet")
    assert rows(aliases.match_offers_own_rules(spark, str(tmp_path))) == rows(offers.match_offers(spark, small))
