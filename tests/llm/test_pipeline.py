import hashlib

import pytest

import corpus_pipeline


def test_encoded_documents_decode_to_their_texts(spark, documents, tokenizer_dir):
    texts = ["Some plain words.", "été, naïve\n\n  x", ""]
    rows = corpus_pipeline.encode(spark, documents([(i, t, "s") for i, t in enumerate(texts)]), "").collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Invented documents with nulls and with columns that bear the names the stages use inside."""
    rows = [(i, None if i % 50 == 7 else f"some plain words {i % 40} and number {i}", "en", "ab"[i % 2] if i % 9 else None, i,
             f"t{i}", i, i, i, "f") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "target string, last int, whole int, source_size int, _found string")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_pass_rows_through_unchanged(spark, odd_documents, stage, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = stage(spark, odd_documents, str(tmp_path))
    assert kept.schema.names == odd_documents.schema.names
    before = {*map(tuple, odd_documents.collect())}
    assert kept.count() and {*map(tuple, kept.collect())} <= before
    assert stage(spark, odd_documents.limit(0), str(tmp_path)).collect() == []


def test_all_stages(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert rows and all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)
