"""The queries' columns against plain versions, on small tables that the tests write."""

import hashlib
import math
import os

import numpy as np
import pytest

from dupelink.llm import queries
from test_alignment import brute as align_brute, made_up_texts
from test_repeats import brute as repeats_brute, made_up_rows

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path)


def test_repeated_passages(spark, documents, tables):
    rows = made_up_rows(2, 50)
    documents([(i, text, "web") for i, text in rows]).write.parquet(f"{tables}/documents.parquet")
    got = queries.repeated_passages(spark, tables).collect()
    want = [(i, words, removed, sha(kept)) for i, words, removed, kept in repeats_brute(rows, 50)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_aligned_tokens(spark, documents, tables, tokenizer_dir):
    texts = made_up_texts()[:300]
    documents([(i, text, "web") for i, text in enumerate(texts)]).write.parquet(f"{tables}/documents.parquet")
    paths = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = queries.aligned_tokens(spark, tables).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, *row[:6], sha(row[6]) if row[0] else "")
                                       for i, row in enumerate(align_brute(texts, paths))]


def test_whitened_vectors(spark, tables):
    rnd = np.random.default_rng(3)
    good = (rnd.standard_normal((200, 20)) @ rnd.standard_normal((20, 20))).astype(np.float32).tolist()
    bad = [None, [None] + good[0][1:], [math.nan] + good[0][1:], [math.inf] + good[0][1:]]
    vectors = good + good[:70] + bad
    spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(
        f"{tables}/embeddings.parquet")
    rows = queries.whitened_vectors(spark, tables).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(270) for c in range(1, 17)]
    x = np.floor(64 * np.array(good, float)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    assert np.abs([r.whitened for r in rows[:3200]]).reshape(200, 16) == pytest.approx(want, abs=1e-8)
    assert [r.deviation for r in rows[:3200:16]] == ((200 * x - x.sum(axis=0))**2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {200} and max(r.identity_error for r in rows) < 1e-9
    assert [r.explained for r in rows[:16]] == pytest.approx(values[::-1][:16] / values.sum())
