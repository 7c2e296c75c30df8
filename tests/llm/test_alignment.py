import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dupelink.llm import alignment
from dupelink.llm.bpe import byte_alphabet


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def brute(texts, paths):
    """Every column of every text, from whole texts and by holding all tokens against each other."""
    a_side = Tokenizer.from_file(paths[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    alphabet = byte_alphabet()

    def spans(tokens):
        ends = np.cumsum([len(raw) for _, raw in tokens]).tolist()
        return [(i, end - len(raw), end) for (i, raw), end in zip(tokens, ends)]

    aligned = []
    for text in texts:
        whole = " " + (text or "")
        found = a_side.encode(whole, add_special_tokens=False)
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        if not text or any(b"".join(raw for _, raw in side) != whole.encode() for side in (a, b)):
            aligned.append(None)
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        within = lambda side, lo, hi: ",".join(str(i) for i, s, e in side if lo <= s and e <= hi)
        groups = ";".join(f"{within(a, lo, hi)}|{within(b, lo, hi)}" for lo, hi in zip([0, *common], common))
        aligned.append((len(a), len(b), len(common), links, groups))
    counts = Counter(link for row in aligned if row for link in row[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[x] == highest[x[1]] for x in row[3]), sum(counts[x] for x in row[3]), row[4])
            for row in aligned]


def made_up_texts():
    rnd = random.Random(12)
    signs = ["the", "ing", "token", "é", "ñ", "中", "😀", "1", "23", "!", ";", "'s", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n",
             "\x1c", "\xa0", "　", "<|endoftext|>", "<s>", "<0x0A>"]
    texts = [None, "", " ", "\n", "  \n x", "a▁b", "x " * 400, "longword" * 200, "é é"]
    return texts + ["".join(rnd.choices(signs, k=rnd.randint(1, 40))) for _ in range(1500)] + ["same text again"] * 20


def test_equals_brute_force(spark, paths):
    texts = made_up_texts()
    df = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    want = brute(texts, paths)
    fields = [f"tokens.{x}" for x in [*alignment.NUMBERS, "groups"]]
    got = alignment.align_tokens(df, *paths).select("id", *fields).orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == want
    # Pairs spread over several lookup tables give the same.
    several = alignment.align_tokens(df, *paths, table_pairs=700).select("id", *fields).orderBy("id").collect()
    assert several == got


def test_small_cache_changes_nothing(paths, monkeypatch):
    texts = made_up_texts()
    with open(paths[0], "rb") as a, open(paths[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    cache = alignment.ChunkCache(aligner)
    whole = cache.totals(*cache.find(texts))
    monkeypatch.setattr(alignment, "CACHED_CHUNKS", 20)
    cache.clear()
    for start in range(0, len(texts), 10):
        numbers, good = cache.totals(*cache.find(texts[start:start + 10]))
        assert (numbers == whole[0][start:start + 10]).all() and (good == whole[1][start:start + 10]).all()
        if cache.full():
            cache.clear()


def test_perfect_hash_is_minimal_and_keys_are_verified():
    ids = np.random.default_rng(5).choice(1 << 24, 20_000, replace=False)
    keys = ids >> 12 << 32 | ids & 0xFFF
    numbering = alignment.PerfectHash(keys)
    assert sorted(numbering(keys).tolist()) == list(range(len(keys)))
    counts = np.arange(len(keys))
    table = alignment.PairTable(numbering, keys, counts)
    assert (table.find(keys)[1] == numbering(keys)).all()
    assert not table.find(np.setdiff1d(np.arange(4096), keys))[1].any()


def test_empty_table_and_clashing_names(spark, paths):
    df = spark.createDataFrame([("Hello  world", 1, 2)], "text string, tokens int, pair int")
    row = alignment.align_tokens(df, *paths).first()
    assert row.pair == 2 and row.tokens.n_links == row.tokens.n_a + row.tokens.n_b - row.tokens.n_groups
    assert alignment.align_tokens(df.limit(0), *paths).collect() == []
