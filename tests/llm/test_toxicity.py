import itertools
import random

import pytest
from pyspark.sql import functions as F

from dupelink.llm import toxicity


def best_passage(hits, cost):
    scores = {}
    for a, b in itertools.combinations_with_replacement(range(len(hits)), 2):
        words = hits[b][0] - hits[a][0] + 1
        scores[hits[a][0], hits[b][0]] = sum(v for _, v in hits[a:b + 1]) - cost * (words - (b - a + 1))
    return max(scores.values())


def test_passages_are_disjoint_and_hold_the_best_one():
    rnd = random.Random(4)
    for _ in range(300):
        places = sorted(rnd.sample(range(200), rnd.randint(1, 12)))
        hits = [(p, rnd.uniform(0.5, 3)) for p in places]
        found = toxicity.find_passages(hits, 0.1)
        assert max(s for _, _, s in found) == pytest.approx(best_passage(hits, 0.1))
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        assert {p for p, _ in hits} <= {p for a, b, _ in found for p in range(a, b + 1)}
    assert toxicity.find_passages([]) == []


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: labelled toxic when they hold two or more of the invented bad words."""
    rnd = random.Random(5)
    words, bad = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(500)], ["grobl", "snark", "fnoord"]
    rows = []
    for i in range(1500):
        text, toxic = rnd.choices(words, k=rnd.randint(5, 300)), i % 5 == 0
        for _ in range(rnd.randint(2, 5) if toxic else 0):
            text.insert(rnd.randrange(len(text)), rnd.choice(bad))
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(corpus):
    model = toxicity.learn_toxicity(corpus, corpus.where("doc_id % 3 > 0"))
    assert set(model.lexicon.odds) == {"grobl", "snark", "fnoord"}
    held = corpus.where("doc_id % 3 = 0").select("toxic", model.score("text").alias("s")).collect()
    right = sum((r["s"]["score"] >= 0.7) == bool(r["toxic"]) for r in held)
    assert right >= 0.98 * len(held)
    assert all(r["s"]["passages"] for r in held if r["s"]["score"] >= 0.7)


def test_odd_texts_and_missing_labels(spark, corpus):
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("x" * 100_000,)], "text string")
    model = toxicity.learn_toxicity(corpus, corpus)
    assert all(0 <= r[0]["score"] < 0.7 for r in odd.select(model.score("text")).collect())
    for labels in (corpus.where("toxic = 2"), corpus.where("toxic = 0"),
                   corpus.withColumn("toxic", F.lit(None).cast("int"))):
        plain = toxicity.learn_toxicity(corpus, labels)
        assert all(0 <= r[0]["score"] <= 1 for r in odd.select(plain.score("text")).collect())
    assert corpus.limit(0).select(model.score("text")).collect() == []


def test_a_few_hundred_labels_are_enough(corpus):
    model = toxicity.learn_toxicity(corpus, corpus.where("doc_id < 300"))
    held = corpus.where("doc_id >= 300").select("toxic", model.score("text").alias("s")).collect()
    found = [bool(r["toxic"]) for r in held if r["s"]["score"] >= 0.7]
    assert sum(found) >= 0.8 * sum(r["toxic"] for r in held) and sum(found) >= 0.95 * len(found)
