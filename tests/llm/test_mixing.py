from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dupelink.llm import mixing


def targets(sizes, weights, most=3):
    """Raise the common level step by step until no source is above its cap."""
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weights[s] for s in sizes if s not in capped)
        share = {s: most * sizes[s] if s in capped else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if s not in capped and share[s] > most * sizes[s]}
        if not over:
            return share
        capped |= over


def mix(df):
    weights = mixing.cycle_weights(df, [5, 2, 1])
    plan = mixing.plan_mixture(df, weights, mixing.word_count("text"))
    return mixing.repetitions(df, plan).withColumn("size", mixing.word_count("text")).collect()


def test_taken_words_come_near_the_targets(documents):
    rows = [(i, "w " * (1 + i * 7 % 40), ["b", "a", "c", "é", None, "a"][i % 6]) for i in range(900)]
    rows += [(5000 + i, "tiny words", "Z") for i in range(3)] + [(6000, None, "void"), (6001, "", "a")]
    found = mix(documents(rows))
    assert len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 3
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    wanted = targets(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)})
    assert target == pytest.approx(wanted)
    assert sum(wanted.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 20
    assert sorted(map(str, mix(documents(rows)))) == sorted(map(str, found))


def test_word_count_uses_ascii_white_space(spark):
    df = spark.createDataFrame([(" a\tb c\x0b ",), (None,), ("",), ("x",)], "text string")
    assert [r[0] for r in df.select(mixing.word_count("text")).collect()] == [2, 0, 0, 1]


def test_no_rows_and_no_words(documents):
    assert mix(documents([(1, "a", "s")]).where(F.lit(False))) == []
    assert [r["times"] for r in mix(documents([(1, None, "s"), (2, "", None)]))] == [0, 0]
