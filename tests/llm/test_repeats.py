import random
import re

import pytest

from dupelink.llm import repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    """(words, removed, kept text) of each row, by listing all windows of all documents."""
    split = [(i, WORDS.findall(text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[at:at + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[at:at + window])] < i:
                gone |= set(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def ordered(rows):
    return sorted(rows, key=repr)


def made_up_rows(seed, window):
    """Invented documents: passages shared whole, in part, overlapping, repeated inside a text, and copies."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcé", k=rnd.randint(1, 3)))
    passages = [[word() for _ in range(rnd.randint(window - 2, 3 * window))] for _ in range(6)]
    rows = [(None, " ".join(passages[0])), (3, None), (4, ""), (5, " \t\n"), (6, "one"), (7, "x " * 9 * window),
            (8, "x\n" * 7 * window), (9, "a b " * 4 * window), (9, " ".join(passages[1])), (9, " ".join(passages[1]))]
    for i in range(60):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [word() for _ in range(rnd.randint(0, window))]
            passage = rnd.choice(passages)
            start = rnd.randint(0, len(passage) // 2)
            words += passage[start:start + rnd.randint(window - 1, 3 * window)]
        rows.append((rnd.randint(-5, 70), "".join(w + rnd.choice([" ", "  ", "\t", "\n", " \x0b\f\r"]) for w in words)))
    return rows + rnd.choices(rows, k=10)


@pytest.mark.parametrize("window", [4, 50])
def test_equals_brute_force(spark, documents, window):
    rows = made_up_rows(window, window)
    df = documents([(i, text, "web") for i, text in rows])
    got = repeats.remove_repeats(df, window=window).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    want = brute(rows, window)
    assert ordered(map(tuple, got)) == ordered(want)
    assert sum(removed for _, _, removed, _ in want) > 100


def test_small_slices_change_nothing(spark, documents, monkeypatch):
    rows = made_up_rows(1, 6)
    df = documents([(i, text, "web") for i, text in rows]).select("doc_id", "text")
    monkeypatch.setattr(repeats, "SLICE", 50)
    batches = [b for b in df.where("doc_id is not null").toArrow().rename_columns(["doc", "text"]).to_batches()]
    assert sum(len(b) for b in repeats._slices(iter(batches))) == sum(map(len, batches))
    assert len(list(repeats._slices(iter(batches)))) > len(batches)


def test_very_long_text(spark, documents):
    text = " ".join(f"w{i}" for i in range(300_000))
    df = documents([(1, text, "web"), (2, "new start " + text, "web"), (3, "y" * 3_000_000, "web")])
    got = {r.doc_id: (r.n_words, r.n_removed, len(r.kept_text)) for r in repeats.remove_repeats(df).collect()}
    assert got == {1: (300_000, 0, len(text)), 2: (300_002, 300_000, 9), 3: (1, 0, 3_000_000)}


def test_empty_table_and_clashing_names(spark):
    df = spark.createDataFrame([(1, "a b c", 5, "p"), (2, "z a b c", 6, "q")],
                               "doc_id long, text string, doc int, pieces string")
    assert repeats.remove_repeats(df.limit(0)).collect() == []
    rows = repeats.remove_repeats(df.withColumn("n_words", df.doc), window=3).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a b c", 5, "p", 3, 0, "a b c"), (2, "z a b c", 6, "q", 4, 3, "z")]


def test_each_text_is_moved_once(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "z a b c")], "doc_id long, text string")
    plan = repeats.remove_repeats(df, window=3)._jdf.queryExecution().optimizedPlan().toString()
    made = [line for line in plan.splitlines() if " AS row#" in line]
    assert len(made) == 1 and ", text#" not in made[0].split(" AS row#")[1]
