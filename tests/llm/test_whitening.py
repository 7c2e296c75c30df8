import numpy as np
import pytest

from dupelink.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, x array<long>")


def rows_of(rnd, count, size, spread=40):
    mixing = rnd.standard_normal((size, size))
    return np.floor(rnd.standard_normal((count, size)) @ mixing * spread).astype(int) + 1_000_000


@pytest.mark.parametrize("spread", [40, 10**8])
def test_equals_a_direct_computation(spark, spread):
    vectors = rows_of(np.random.default_rng(1), 300, 6, spread).tolist()
    df = frame(spark, vectors + vectors[:150] + [vectors[0]] * 200 + [None])
    model = whitening.fit_whitening(df, "x", components=4)
    exact = np.array(vectors, object)
    n = len(vectors)
    assert model.rows == n and model.sums == exact.sum(axis=0).tolist()
    off = exact * n - exact.sum(axis=0)
    matrix = (off.T @ off / n**3).astype(float)
    values = np.linalg.eigvalsh(matrix)[::-1]
    assert model.explained == pytest.approx(values[:4] / np.trace(matrix), rel=1e-12)
    assert model.identity_error < 1e-9
    got = df.select("id", "x", model.apply("x").alias("w")).orderBy("id").collect()
    assert [int(r.w.deviation) for r in got[:n]] == (off**2).sum(axis=1).tolist()
    white = np.array([r.w.whitened for r in got[:n]])
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    # Each component follows an eigenvector of the covariance.
    units = model.axes * np.sqrt(values[:4])
    assert matrix @ units == pytest.approx(units * values[:4], rel=1e-6, abs=values[0] * 1e-10)
    assert got[-1].w is None


def test_few_equal_or_no_vectors(spark):
    flat = frame(spark, [[1, 5, 5], [3, 5, 5], [3, 5, 5]])
    model = whitening.fit_whitening(flat, "x")
    assert model.axes.shape == (3, 1) and model.explained.tolist() == [1.0]
    assert [r.w.whitened for r in flat.select(model.apply("x").alias("w")).collect()] == [[-1.0], [1.0], [1.0]]
    same = frame(spark, [[7, 7]] * 3)
    model = whitening.fit_whitening(same, "x")
    assert [(int(r.w.deviation), r.w.whitened) for r in same.select(model.apply("x").alias("w")).collect()] == [(0, [])] * 3
    empty = whitening.fit_whitening(same.limit(0), "x")
    assert empty.rows == 0 and same.limit(0).select(empty.apply("x")).collect() == []


def test_vectors_of_several_sizes_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 2 dimensions"):
        whitening.fit_whitening(frame(spark, [[1], [1, 2]]), "x")
