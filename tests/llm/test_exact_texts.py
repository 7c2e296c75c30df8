import hashlib
import re

from dupelink.llm import exact

TEXTS = [(1, "a b"), (2, "ab"), (3, "a\tb  "), (4, None), (5, ""), (6, " \n"), (7, "AB"), (8, "ab "),
         (9, "x" * 100_000 + "1"), (10, "x" * 100_000 + "2"), (11, "x" * 100_000 + " 1"), (None, "ab   "),
         (12, "a   b")]


def expected(rows):
    groups = {}
    for i, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(body, []).append((-len(text or ""), i is None, i))
    out = []
    for i, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[body], key=lambda r: (r[0], r[1], r[2] or 0))[2]
        out.append((i, keep, len(groups[body]), hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    rows = exact.mark_copies(df).collect()
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows)
    return sorted([(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows], key=str)


def test_groups_equal_a_dictionary(spark):
    df = spark.createDataFrame(TEXTS, "doc_id long, text string")
    assert found(df) == expected(TEXTS)


def test_common_text_is_sorted_in_runs(spark):
    rows = [(i, "same  text" if i % 3 else f"own {i}") for i in range(600)] + [(1000, "same text     ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert exact.common_texts(df, "text", 8)
    assert found(df) == expected(rows)


def test_rows_without_copies(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, "b", None), (3, "a ", 1)],
                               "doc_id long, text string, kept int")
    assert sorted(map(tuple, exact.drop_copies(df).collect())) == [(2, "b", None), (3, "a ", 1)]
    assert exact.drop_copies(df.limit(0)).columns == ["doc_id", "text", "kept"]
    assert exact.drop_copies(df.limit(0)).count() == 0
