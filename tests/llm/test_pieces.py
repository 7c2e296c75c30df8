import os
import random

import pytest
import sentencepiece

from dupelink.llm import pieces


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_counts_equal_the_library(path, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = pieces.PieceCounter(file.read())
    rnd = random.Random(6)
    signs = ["a", "b", "ha", " ", "  ", "\n", "\t", "é", "1", "①", "▁", "<s>", "</s>", "<0x0A>", "the", "ing", "中", "😀"]
    texts = [None, "", " ", "   ", "a" * 4097, "haha" * 999, "the theme then " * 50, " " * 333, "中文" * 200]
    texts += ["".join(rnd.choices(signs, k=rnd.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(chr(rnd.choice([rnd.randint(1, 0x250), rnd.randint(0x3000, 0x9FFF)])) for _ in range(30))
              for _ in range(500)]
    wanted = [len(library.encode(t or "")) for t in texts]
    assert counter.count(texts) == wanted
    monkeypatch.setattr(pieces, "CACHED_WORDS", 50)
    monkeypatch.setattr(pieces, "BATCH_SYMBOLS", 64)
    counter.counts = {}
    assert [n for i in range(0, len(texts), 7) for n in counter.count(texts[i:i + 7])] == wanted


def test_column(spark, path):
    df = spark.createDataFrame([(1, "Hello  world\n"), (2, None), (3, ""), (3, "")], "n long, text string")
    count = pieces.token_counter(spark, path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r[0] for r in df.select(count("text")).collect()] == [len(library.encode("Hello  world\n")), 0, 0, 0]
    assert df.limit(0).select(count("text")).collect() == []
