"""Every rule pattern finds the same matches in Spark as in Python's ``re``."""

import random
import re

from pyspark.sql import functions as F

from dupelink.functions.features import find_all
from dupelink.functions.regex import NOT_SPACE, WORD, literal_word_pattern
from dupelink.functions.rules import (ALIASES, BRAND_PATTERN, COLOR_PATTERN, MODEL_PATTERNS,
                                      TITLE_PATTERNS)

# Made-up text pieces: rule words, digits and units, accented and Greek
# letters, a combining accent, superscripts, underscores, hyphens, dots and
# several kinds of Unicode white space.
PIECES = ["usb", "USB", "3.0", "sdhc", "SDXC", "micro", "sd", "card", "16GB", "8 GB", "gb", "ver",
          "Ver.", "2.1", "i5-3320M", "ID", "Part", "#", ":", "class", "Class", "10", "uhs-i", "UHS-II",
          "633x", "V30", "adapter", "Flash", "pro", "Ultra", "extreme", "sandisk", "Kingston", "black",
          "grey", "a400", "s7", "8gb", "evolution", "dual", "sdcz48", "mk123", "lsd16gb", "c20m",
          "m\u00e9moire", "\u00e9cran", "port\u00e1til", "\u03a3", "\u00df", "e\u0301", "\u00b2",
          "\u00bd", "_", "-", "(", ")", ".", ",", "!", " ", "\u00a0", "  ", "\t", "\u2009", "\u3000",
          "\x1c", "\u01c5", "\u216b", "\u0663"]


def _texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_patterns_agree_with_python(spark):
    texts = _texts(400, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cases = [(p, True) for p in TITLE_PATTERNS] + [(p, False) for p in MODEL_PATTERNS + [BRAND_PATTERN, COLOR_PATTERN]]
    cols = [find_all(F.col("t"), p, ignore_case=ci).alias(f"c{k}") for k, (p, ci) in enumerate(cases)]
    for row in df.select("i", *cols).collect():
        text = texts[row.i]
        for k, (p, ci) in enumerate(cases):
            want = re.findall(p, text, re.IGNORECASE if ci else 0)
            assert row[f"c{k}"] == want, (p, text)


def test_alias_patterns_agree_with_python(spark):
    texts = [t.lower() for t in _texts(300, 11)]
    variants = [v for _, vs in ALIASES for v in vs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = [F.regexp_replace(F.col("t"), literal_word_pattern(v), "<>").alias(f"c{k}")
            for k, v in enumerate(variants)]
    for row in df.select("i", *cols).collect():
        for k, v in enumerate(variants):
            assert row[f"c{k}"] == re.sub(r"\b" + re.escape(v) + r"\b", "<>", texts[row.i]), (v, texts[row.i])


def test_cleaning_and_tokens_agree_with_python(spark):
    import brute
    from dupelink.functions.text import clean_text, normalize_text, token_list
    texts = _texts(400, 23)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", normalize_text("t").alias("n"), clean_text("t").alias("c"),
                     token_list("t").alias("k")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.n == brute.normalize(text), text
        assert r.c == brute.clean(text), text
        assert r.k == text.lower().split(), text


def test_classes_look_up_common_characters_first(spark):
    assert WORD.startswith(r"[\w") and NOT_SPACE.startswith("[!-~")
    df = spark.createDataFrame([(chr(c),) for c in [*range(0x500), *range(0x2000, 0x2030), 0x205F, 0x3000]], "c string")
    for c, word, visible in df.select("c", F.col("c").rlike(WORD), F.col("c").rlike(NOT_SPACE)).collect():
        assert (word, visible) == (c.isalnum() or c == "_", not c.isspace()), ascii(c)
