"""Alias rule reports against plain Python and against whole matching runs."""

import re
from collections import Counter

import brute
from dupelink.functions.rules import ALIASES
from dupelink.plans import aliases
from dupelink.plans.matching import keyed_offers, match_offers_df
from dupelink.sources.tables import offers

RULES = [(canonical, variant) for canonical, variants in ALIASES for variant in variants]


def _rewrites(text):
    """Numbers of the rules that change the text."""
    fired, text = [], brute.normalize(text) or ""
    for number, (canonical, variant) in enumerate(RULES, 1):
        after = re.sub(r"\b" + re.escape(variant) + r"\b", canonical, text)
        if after != text:
            fired.append(number)
        text = after
    return fired


def test_rule_usage(spark, small):
    table = offers(spark, small)
    used = {r.rule_no: r for r in aliases.alias_rule_usage(spark, small).collect()}
    assert [(used[n].canonical, used[n].variant) for n in range(1, len(RULES) + 1)] == RULES
    rows = table.select("name", "brand").collect()
    names = Counter(n for r in rows for n in _rewrites(r.name))
    brands = Counter(n for r in rows for n in _rewrites(r.brand))
    assert {n: (r.names, r.brands) for n, r in used.items()} == {n: (names[n], brands[n]) for n in used}
    # Leave out the rule that most keys depend on, and clean everything again.
    top = max(used.values(), key=lambda r: r.keys)
    others = [(c, [v]) for n, (c, v) in enumerate(RULES, 1) if n != top.rule_no]
    keys = {r.id: r.block_key for r in keyed_offers(table).collect()}
    changed = sum(keys[r.id] != r.block_key for r in keyed_offers(table, aliases=others).collect())
    assert top["keys"] == changed > 0


def _pairs(df):
    return {(r.lid, r.rid): r.score for r in df.collect()}


def test_changed_matches_lead_from_one_run_to_the_other(spark, small):
    table = offers(spark, small)
    own = aliases.alias_list(spark.read.parquet(f"{small}/alias_rules.parquet"))
    before, after = _pairs(match_offers_df(table)), _pairs(match_offers_df(table, keyed=keyed_offers(table, aliases=own)))
    rows = aliases.offer_match_stability(spark, small).collect()
    assert {(r.lid, r.rid): r.score for r in rows if r.change == "lost"} == \
        {p: s for p, s in before.items() if p not in after}
    assert {(r.lid, r.rid): r.score for r in rows if r.change == "gained"} == \
        {p: s for p, s in after.items() if p not in before}
    assert rows


def test_causes_and_equal_runs(spark):
    schema = "id long, block_key string, tokens array<string>"
    # Two offers share a small block in one run, a block of 100 in the other.
    small = spark.createDataFrame([(i, "a" if i < 2 else f"k{i}", ["x"]) for i in range(100)], schema)
    large = spark.createDataFrame([(i, "a", ["x"]) for i in range(100)], schema)
    apart = spark.createDataFrame([(i, f"k{i}", ["x"]) for i in range(100)], schema)
    assert [tuple(r) for r in aliases.changed_matches(small, large).collect()] == [(0, 1, "lost", 1.0, "block_size")]
    assert [tuple(r) for r in aliases.changed_matches(apart, small).collect()] == [(0, 1, "gained", 1.0, "key")]
    assert aliases.changed_matches(small, small).count() == 0


def test_own_rules_are_literal(spark):
    rules = spark.createDataFrame([(2, "$1 \\ b", "b"), (1, "b", "a"), (3, "x", ""), (4, "", "oem")],
                                  "rule_no long, canonical string, variant string")
    from dupelink.functions.text import apply_aliases
    texts = spark.createDataFrame([("a ab oem",), (None,)], "text string")
    assert [r[0] for r in texts.select(apply_aliases("text", aliases.alias_list(rules))).collect()] == ["$1 \\ b ab ", None]
    assert texts.select(apply_aliases("text", [])).first()[0] == "a ab oem"
