"""Column functions: cleaning, features, keys, tokens, fingerprints, price text."""

import hashlib
import random
import re
import struct

import pytest
from pyspark.sql import functions as F

import brute
from dupelink.functions.features import offer_key_from_clean, title_features, title_key, with_clean_fields
from dupelink.functions.fingerprints import double_text, fingerprint, record_fingerprint, record_text
from dupelink.functions.regex import to_java
from dupelink.functions.similarity import braun_blanquet, jaccard
from dupelink.functions.rules import ALIASES
from dupelink.functions.text import (apply_aliases, clean_text, normalize_text, rules_by_variant,
                                     sorted_token_set)

CLEANING = [
    ("USB-C", "usb"),
    ("USB 3.0", "usb 30"),
    ("UHS-1", "uhsi"),
    ("Cl 10", "class10"),
    ("Classe 10", "class 10"),
    ("Mémoire stick", "flash drive"),
    ("hard disk drive", "hard drive drive"),
    ("SDHC card", "sd card card"),
    ("micro SDHC card", "micro sd card"),
    ("Écran portátil", "screen portable"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame(CLEANING + [(None, None)], "text string, expected string")
    got = df.select("expected", clean_text(F.col("text")).alias("clean")).collect()
    assert [(r.expected, r.clean) for r in got] == [(e, e) for _, e in CLEANING] + [(None, None)]


def test_aliases_alone_are_case_sensitive_and_keep_dead_variants_live(spark):
    df = spark.createDataFrame([("usb-c cable",), ("USB-C cable",), ("uhs-i card",), ("cl 10",)], "t string")
    got = [r[0] for r in df.select(apply_aliases(F.col("t"))).collect()]
    assert got == [brute.aliases(t) for t in ["usb-c cable", "USB-C cable", "uhs-i card", "cl 10"]]
    assert got[1] == "USB-C cable"


def test_only_needed_rules_run_with_the_result_of_all(spark):
    # Made-up rules over few letters, so that they feed, cut and empty one another in many ways.
    rnd = random.Random(11)
    term = lambda least: "".join(rnd.choices("ab -", k=rnd.randint(least, 4)))
    texts = ["".join(rnd.choices("aab  -", k=rnd.randint(0, 14))) for _ in range(400)]
    df = spark.createDataFrame([*enumerate(texts)], "n int, t string").coalesce(1)
    for _ in range(25):
        rules = [(term(rnd.randint(0, 1)), [term(1) for _ in range(rnd.randint(1, 3))]) for _ in range(rnd.randint(1, 8))]
        want = []
        for text in texts:
            for canonical, variants in rules:
                for variant in variants:
                    text = re.sub(r"\b" + re.escape(variant) + r"\b", canonical, text)
            want.append(text)
        assert [r[0] for r in df.orderBy("n").select(apply_aliases("t", rules)).collect()] == want, rules


def test_few_rules_are_needed():
    needed = rules_by_variant()
    assert max(len(numbers) for v, numbers in needed.items() if not v.endswith(" ")) <= 12
    assert "pen drive" in needed and "flash drive" not in needed


def test_normalize_keeps_accents_and_spacing(spark):
    # Made-up text with a no-break space, a combining accent and symbols.
    text = "Ça  va — été ²½ _x_!"
    got = spark.createDataFrame([(text,)], "t string").select(normalize_text(F.col("t"))).first()[0]
    assert got == brute.normalize(text)


TITLES = [
    (1, "Acme X1 8GB", "8gb acme gb x1"),
    (2, "8gb ACME x1", "8gb acme gb x1"),
    (3, "Acme X1 8 GB", "8 8 gb acme gb x1"),
    (4, "Acme, X1 8GB", "8gb acme gb x1"),
    (5, "Acme, X1, 8GB!", "8gb acme gb x1"),
    (6, None, "nan"),
    (7, None, "nan"),
    (8, "!!!", None),
    (9, "!!!", None),
    (10, "Tool ver 2", " 2 tool ver"),
    (11, "ProBook i5-3320M", "3320m i5 i5-3320m pro probook"),
]


def test_title_keys(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in TITLES], "id long, title string")
    got = {r.id: r.k for r in df.select("id", title_key(F.col("title")).alias("k")).collect()}
    assert got == {i: k for i, _, k in TITLES}


def test_title_features_keep_repeats_and_groups(spark):
    df = spark.createDataFrame([("Acme X1 8GB",)], "title string")
    assert df.select(title_features(F.col("title"))).first()[0] == ["gb", "acme", "x1", "8gb", "8gb", "8gb"]


OFFERS = [
    (1, "SanDisk Ultra 16GB black", None, "16gb black sandisk ultra"),
    (2, "Ultra 16GB black", "SanDisk", "16gb black sandisk ultra"),
    (3, "SanDisk Ultra, 16GB (black)", None, "16gb black sandisk ultra"),
    (4, "Kingston A400 8GB", None, "8g a40 a400 kingston"),
    (5, "Samsung dual sim", None, "dual  samsung"),
    (6, None, "Sony", "sony"),
    (7, None, "Sony", "sony"),
    (8, "plain cable", None, ""),
    (9, "plain cable", None, ""),
]


def test_offer_keys(spark):
    df = spark.createDataFrame([(i, n, b) for i, n, b, _ in OFFERS], "id long, name string, brand string")
    keyed = with_clean_fields(df).select(
        "id", offer_key_from_clean(F.col("clean_name"), F.col("clean_brand")).alias("k"))
    assert {r.id: r.k for r in keyed.collect()} == {i: k for i, _, _, k in OFFERS}
    assert keyed.schema["k"].nullable is False


def test_token_sets_split_on_python_whitespace(spark):
    # Made-up name using a no-break space and an information separator.
    name = "  16GB, Stick\x1cstick  USB  "
    got = spark.createDataFrame([(name,), (None,), ("   ",)], "n string").select(
        sorted_token_set(F.col("n"))).collect()
    assert [r[0] for r in got] == [sorted(brute.tokens(name)), ["nan"], []]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_token_sets_need_no_pattern_search_or_comparison_function(spark):
    plan = _plan(spark.createDataFrame([("a b",)], "n string").repartition(2).select(sorted_token_set("n")))
    assert "regexp" not in plan and "lambda" not in plan


def test_cleaning_normalises_each_field_once(spark):
    table = spark.createDataFrame([("USB-Stick 64GB", "PNY")], "name string, brand string").repartition(2)
    plan = _plan(with_clean_fields(table))
    assert [plan.count(f"regexp_replace(lower({field}#") for field in ("name", "brand")] == [1, 1]


@pytest.mark.parametrize("a,b,score,jac", [
    (["a", "b"], ["a", "c"], 0.5, 1 / 3),
    ([str(i) for i in range(10)], [str(i) for i in range(7)] + ["x", "y", "z"], 0.7, 7 / 13),
    ([], [], None, None),
    (["a"], [], 0.0, 0.0),
])
def test_scores(spark, a, b, score, jac):
    df = spark.createDataFrame([(a, b)], "a array<string>, b array<string>")
    row = df.select(braun_blanquet(F.col("a"), F.col("b")), braun_blanquet(F.col("b"), F.col("a")),
                    jaccard(F.col("a"), F.col("b"))).first()
    assert row[0] == row[1]
    assert (row[0] is None and score is None) or abs(row[0] - score) < 1e-12
    assert (row[2] is None and jac is None) or abs(row[2] - jac) < 1e-12


def test_double_text_matches_python_repr(spark, medium):
    rnd = random.Random(2)
    prices = [10.0, 19.99, 80000000.0, 0.0001, 0.5, 123456.78, 1e15, 99999999.99, 0.0, -0.0, 1e16, 2e23, 9e-5, 5e-324,
              1.7976931348623157e308, 2.2250738585072014e-308, 9999999999999998.0, 8.41e21, 2.0**70]
    prices += [struct.unpack("d", rnd.randbytes(8))[0] for _ in range(4000)]
    prices += [rnd.choice([-1, 1]) * round(rnd.random(), rnd.randint(1, 17)) * 10.0**rnd.randint(-30, 30) for _ in range(4000)]
    prices = [p for p in prices if p == p]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    for p, text in df.select("p", double_text(F.col("p"))).collect():
        # Of several texts with 17 digits that read back as the same value, another one may be chosen.
        digits = re.sub(r"e.*|\D", "", repr(p)).lstrip("0")
        assert text == repr(p) or (len(digits) == 17 and float(text) == p and len(text) == len(repr(p))), p
    real = spark.read.parquet(f"{medium}/offers.parquet").select("price").distinct()
    for p, text in real.select("price", double_text(F.col("price"))).collect():
        assert text == ("nan" if p is None or p != p else repr(p))


def test_record_text_and_pipe_collision(spark):
    rows = [(1, "x", 10.0, "a|b", "c", None), (2, "x", 10.0, "a", "b|c", None)]
    df = spark.createDataFrame(rows, "id long, name string, price double, brand string, "
                                     "description string, category string")
    got = df.select(record_text().alias("t"), record_fingerprint().alias("f")).collect()
    assert got[0].t == got[1].t == "x|10.0|a|b|c|nan" == brute.record_text("x", 10.0, "a|b", "c", None)
    assert got[0].f == got[1].f == hashlib.sha256(b"x|10.0|a|b|c|nan").hexdigest()


def test_title_fingerprint(spark):
    df = spark.createDataFrame([("Acme é",), (None,)], "t string")
    got = [r[0] for r in df.select(fingerprint("t")).collect()]
    assert got == [brute.sha256("Acme é"), None]


def test_regex_translation_word_classes():
    from dupelink.functions.regex import BOUNDARY, END_OF_WORD, START_OF_WORD, WORD
    # Next to atoms that always match a word character, one side suffices.
    assert to_java(r"\b\w+\b") == START_OF_WORD + WORD + "+" + END_OF_WORD
    # The same next to a group whose every alternative starts or ends with one.
    assert to_java(r"\b(ab|cd)\b") == START_OF_WORD + "(ab|cd)" + END_OF_WORD
    # Next to an optional atom or alternative the full boundary test stays.
    assert to_java(r"\b(a|b?)\b") == BOUNDARY + "(a|b?)" + BOUNDARY
    assert to_java(r"\bx?y\b") == BOUNDARY + "x?y" + END_OF_WORD
    assert to_java(r"cl \b") == "cl " + BOUNDARY
    assert to_java(r"[\w+]") == r"[A-Za-z0-9_\p{L}\p{N}+]"
    assert to_java(r"[\d]+", ignore_case=True) == r"(?iu)[\p{Nd}]+"
