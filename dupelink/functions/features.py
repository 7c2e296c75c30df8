"""Feature extraction and blocking keys for titles and product offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dupelink.functions.regex import to_java
from dupelink.functions.rules import (ALIASES, BRAND_PATTERN, COLOR_PATTERN, MISSING_TEXT,
                                      MODEL_PATTERNS, TITLE_PATTERNS)
from dupelink.functions.text import apply_aliases, normalize_text, strip_spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group_index(pattern: str) -> int:
    """1 when the pattern has a capture group (``findall`` then returns it), else 0."""
    i = 0
    while i < len(pattern):
        if pattern[i] == "\\":
            i += 2
            continue
        if pattern[i] == "(" and pattern[i + 1:i + 2] != "?":
            return 1
        i += 1
    return 0


def find_all(c: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """All non-overlapping matches of a Python-dialect pattern, left to right.

    Like ``re.findall``: a pattern with a capture group yields that group (an
    unmatched optional group yields ''), otherwise the whole match.
    """
    return F.regexp_extract_all(_col(c), F.lit(to_java(pattern, ignore_case)),
                                _group_index(pattern))


def _extract_or_empty(c: Column, pattern: str) -> Column:
    return F.coalesce(find_all(c, pattern), F.array().cast("array<string>"))


# --------------------------------------------------------------------- titles

def title_features(c: Column | str, missing: str = MISSING_TEXT) -> Column:
    """Raw title features: every title pattern's matches, in pattern order.

    Each pattern scans the whole title case-insensitively; each match (or its
    group) is lower-cased and stripped.  Repeats stay.  NULL reads as ``nan``.
    """
    text = F.coalesce(_col(c), F.lit(missing))
    found = F.concat(*[find_all(text, p, ignore_case=True) for p in TITLE_PATTERNS])
    return F.transform(found, lambda x: strip_spaces(F.lower(x)))


def collapse_key(features: Column, empty_as_null: bool) -> Column:
    """Distinct features sorted by code point and joined by one space."""
    key = F.array_join(F.sort_array(F.array_distinct(features)), " ")
    if empty_as_null:
        return F.when(F.size(features) > 0, key)
    return key


def title_key(c: Column | str) -> Column:
    """Title blocking key: NULL for titles with no features."""
    return collapse_key(title_features(c), empty_as_null=True)


# --------------------------------------------------------------------- offers

def brands(clean: Column) -> Column:
    """Known brand names found as whole words in cleaned text; [] for NULL."""
    return _extract_or_empty(clean, BRAND_PATTERN)


def model_codes(clean: Column) -> Column:
    return _extract_or_empty(clean, MODEL_PATTERNS[0])


def product_lines(clean: Column) -> Column:
    return _extract_or_empty(clean, MODEL_PATTERNS[1])


def part_numbers(clean: Column) -> Column:
    return _extract_or_empty(clean, MODEL_PATTERNS[2])


def short_codes(clean: Column) -> Column:
    return _extract_or_empty(clean, MODEL_PATTERNS[3])


def colors(clean: Column) -> Column:
    return _extract_or_empty(clean, COLOR_PATTERN)


def offer_features(clean_name: Column, clean_brand: Column) -> Column:
    """All product-key features: brands, four model shapes and colours from the
    cleaned name, then brands from the cleaned brand field."""
    return F.concat(brands(clean_name), model_codes(clean_name), product_lines(clean_name),
                    part_numbers(clean_name), short_codes(clean_name), colors(clean_name),
                    brands(clean_brand))


def offer_key_from_clean(clean_name: Column, clean_brand: Column) -> Column:
    """Product blocking key from cleaned fields; '' when there are no features."""
    return collapse_key(offer_features(clean_name, clean_brand), empty_as_null=False)


def with_clean_fields(df, name: str = "name", brand: str = "brand", aliases=ALIASES):
    """Add ``clean_name`` and ``clean_brand`` in a projection of their own.

    Keeping the cleaned text in its own projection lets every extractor read
    it instead of repeating the alias fold once per extractor.
    """
    # Normalised in a projection before, since the alias rules read the text twice.
    normal = df.withColumns({"clean_name": normalize_text(name), "clean_brand": normalize_text(brand)})
    return normal.withColumns({c: apply_aliases(c, aliases) for c in ("clean_name", "clean_brand")})
