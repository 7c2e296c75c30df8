import numpy as np
from pyspark.sql import functions as F

from dupelink.llm import nearest


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 48)) + rng.normal(size=(20, 48))[rng.integers(0, 20, 1500)] * 2
    vectors[700:720] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [0.0] * 48), (2200, [float("nan")] * 48), (2300, [None] + [1.0] * 47),
             (2400, [1.0] * 3), (2500, [float("inf")] * 48), (None, [1.0] * 48)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest.search(nearest.build_index(df, "embedding", "vec_id"), F.col("id") % 50 == 0, 10).collect()
    assert len(found) == 30 * 10
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[query])**2).sum(axis=1))
        distance[query] = np.inf
        wanted = np.lexsort((np.arange(1500), distance))[:10].tolist()
        own = sorted((r for r in found if r["query"] == query), key=lambda r: r["rank"])
        assert [r["distance"] for r in own] == [distance[r["id"]] for r in own]
        hits += len(set(wanted) & {r["id"] for r in own})
    assert hits >= 0.95 * len(found)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])], "id long, v array<float>")
    index = nearest.build_index(df, "v", "id")
    rows = sorted(nearest.search(index, F.col("id") == 0, 10).collect())
    assert [(r["rank"], r["id"], r["distance"]) for r in rows] == [(1, 1, 0.0), (2, 2, 2.0)]
    assert nearest.search(nearest.build_index(df.limit(0), "v", "id"), F.lit(True), 10).count() == 0


def test_plan_does_not_grow_with_the_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 10)
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "id long, v array<double>")
    found = nearest.search(nearest.build_index(df, "v", "id"), F.lit(True), 1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" not in plan and "Union" not in plan
    assert sorted(r["query"] for r in found.collect()) == list(range(40))
