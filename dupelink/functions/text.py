"""Text normalisation, alias rewriting and whitespace tokenisation as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dupelink.functions.regex import (BOUNDARY, END_OF_WORD, SPACE_CHARS, START_OF_WORD, WHITESPACE, WORD_CHARS,
                                      literal_text_pattern, literal_word_pattern)
from dupelink.functions.rules import ALIASES, MISSING_TEXT

# Anything that is neither a word character nor white space.
_PUNCTUATION = rf"[^\w{WORD_CHARS}{SPACE_CHARS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then delete every character that is not a word character or white space.

    Accents stay, white space runs stay and nothing is trimmed.  NULL stays NULL.
    """
    return F.regexp_replace(F.lower(_col(c)), _PUNCTUATION, "")


def alias_rules(aliases: list[tuple[str, list[str]]] = ALIASES) -> Column:
    """The alias table as a literal array of (number, alias, pattern, canonical) in application order."""
    rules = []
    for canonical, variants in aliases:
        # In a replacement, backslash and dollar sign have a meaning of their own.
        written = canonical.replace("\\", "\\\\").replace("$", "\\$")
        for variant in variants:
            rules.append(F.struct(F.lit(len(rules) + 1).alias("number"), F.lit(variant).alias("alias"),
                                  F.lit(literal_word_pattern(variant)).alias("pattern"),
                                  F.lit(written).alias("canonical")))
    return F.array(*rules)


def _is_word(text: str, at: int) -> bool:
    """Whether a word character stands at that place; there is none outside the text."""
    return 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")


def _completes(canonical: str, variant: str) -> bool:
    """Whether writing ``canonical`` between word boundaries can complete ``variant`` as whole words.

    The two are laid over each other at every offset where they share a character.
    They must agree there, and the variant's ends must be word boundaries: inside the
    canonical term by its own characters, at its ends because a variant stood there.
    """
    for start in range(1 - len(variant), len(canonical)):
        end = start + len(variant)
        low, high = max(start, 0), min(end, len(canonical))
        if (canonical[low:high] == variant[low - start:high - start]
                and (start == 0 or _is_word(canonical, low) != (
                    _is_word(canonical, start - 1) if start > 0 else _is_word(variant, -start - 1)))
                and (end == len(canonical) or _is_word(canonical, high - 1) != (
                    _is_word(canonical, end) if end < len(canonical) else _is_word(variant, len(canonical) - start)))):
            return True
    return False


def rules_by_variant(aliases: list[tuple[str, list[str]]] = ALIASES) -> dict[str, list[int]]:
    """For each variant, the numbers (from 1) of all rules that a text can need because it holds it.

    These are the variant's own rules, those of variants that it begins with, and later
    rules that the terms written by any of them can bring about.  A rule whose two sides
    don't begin and end alike (word character or not) moves word boundaries, so all later
    rules may follow from it.  Rules that replace a term by itself are never needed.
    """
    rules = [(canonical, variant) for canonical, variants in aliases for variant in variants]
    variants = {variant for _, variant in rules}
    follows = {c: {v for v in variants if _completes(c, v)} for c, _ in rules}
    reached: list[set[int]] = [set()] * len(rules)
    for i in reversed(range(len(rules))):
        canonical, variant = rules[i]
        alike = canonical and all(_is_word(canonical, at % len(canonical)) == _is_word(variant, at % len(variant))
                                  for at in (0, -1))
        later = range(i + 1, len(rules))
        if canonical != variant:
            reached[i] = {i + 1}.union(*(reached[j] for j in later if not alike or rules[j][1] in follows[canonical]))
    needed = {v: sorted(set().union(*(reached[i] for i, (_, other) in enumerate(rules) if v.startswith(other))))
              for v in variants}
    return {v: numbers for v, numbers in needed.items() if numbers}


def variant_pattern(variants: list[str]) -> str:
    """A regular expression that captures, at every place, the longest variant that stands there as whole words.

    Variants are grouped by their first character, so at each place the matcher
    compares one character per group instead of trying every variant.
    """
    groups: dict[str, list[str]] = {}
    for v in sorted(variants, key=len, reverse=True):
        groups.setdefault(v[0], []).append(literal_text_pattern(v[1:]) + (END_OF_WORD if _is_word(v, len(v) - 1) else BOUNDARY))
    found = {True: [], False: []}
    for head, tails in sorted(groups.items()):
        found[_is_word(head, 0)].append(f"{literal_text_pattern(head)}(?:{'|'.join(tails)})")
    sides = [f"{edge}(?:{'|'.join(found[word])})" for word, edge in ((True, START_OF_WORD), (False, BOUNDARY)) if found[word]]
    return f"(?=({'|'.join(sides)}))"


def _needed_rules(text: Column, aliases: list[tuple[str, list[str]]]) -> Column:
    """The rules that can change the text, in application order; NULL for NULL."""
    needed, rules = rules_by_variant(aliases), alias_rules(aliases)
    if not needed:
        return F.when(text.isNotNull(), F.slice(rules, 1, 0))
    lookup = F.create_map(*[x for v, numbers in needed.items() for x in (F.lit(v), F.array(*map(F.lit, numbers)))])
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(variant_pattern([*needed])), F.lit(1)))
    numbers = F.array_distinct(F.flatten(F.transform(found, lambda v: F.element_at(lookup, v))))
    return F.transform(F.sort_array(numbers), lambda n: F.get(rules, n - 1))


def apply_aliases(c: Column | str, aliases: list[tuple[str, list[str]]] = ALIASES,
                  without: Column | None = None) -> Column:
    """Replace whole-word variants by canonical terms, rule after rule.

    One scan finds the variants that the text holds.  A table then tells which rules
    these and the terms written for them can set off, and only those are run, in order;
    the result is that of running all rules.  ``without`` is the number (from 1) of a
    rule to leave out.
    """
    text = _col(c)
    if not any(variants for _, variants in aliases):
        return text

    def step(acc: Column, rule: Column) -> Column:
        fires = acc.contains(rule["alias"])
        if without is not None:
            fires = fires & (rule["number"] != without)
        return F.when(fires, F.regexp_replace(acc, rule["pattern"], rule["canonical"])).otherwise(acc)

    return F.aggregate(_needed_rules(text, aliases), text, step)


def rewriting_rules(c: Column | str, aliases: list[tuple[str, list[str]]] = ALIASES) -> Column:
    """Numbers (from 1) of the alias rules that change the text at their turn; none for NULL."""
    text, none = _col(c), F.array().cast("array<int>")

    def step(state: Column, rule: Column) -> Column:
        before, fired = state["text"], state["fired"]
        after = F.when(before.contains(rule["alias"]),
                       F.regexp_replace(before, rule["pattern"], rule["canonical"])).otherwise(before)
        return F.struct(after.alias("text"), F.when(after != before, F.concat(fired, F.array(rule["number"])))
                        .otherwise(fired).alias("fired"))

    return F.coalesce(F.aggregate(_needed_rules(text, aliases), F.struct(text.alias("text"), none.alias("fired")), step,
                                  lambda state: state["fired"]), none)


def clean_text(c: Column | str, aliases: list[tuple[str, list[str]]] = ALIASES) -> Column:
    """The cleaning the product key uses: normalize, then apply the alias rules."""
    return apply_aliases(normalize_text(c), aliases)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip``).

    A character-set trim, cheaper than a regular expression per value.
    """
    return F.trim(c, F.lit(WHITESPACE))


def token_list(c: Column | str, missing: str | None = MISSING_TEXT) -> Column:
    """Lower-cased pieces between white-space runs, with repeats.

    A NULL text is read as ``missing`` (the text ``nan`` by default), so two
    missing names share the token ``nan``; pass ``missing=None`` to keep NULL.
    """
    text = _col(c)
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    # Splitting at one fixed character takes half the time of a search for all kinds of white space.
    spaced = F.translate(F.lower(text), WHITESPACE, " " * len(WHITESPACE))
    return F.array_remove(F.split(spaced, " "), "")


def token_set(c: Column | str, missing: str | None = MISSING_TEXT) -> Column:
    """Distinct lower-cased white-space tokens; punctuation stays attached."""
    return F.array_distinct(token_list(c, missing))


def sorted_token_set(c: Column | str, missing: str | None = MISSING_TEXT) -> Column:
    """``token_set`` sorted by code point, a canonical form for comparing sets."""
    return F.sort_array(token_set(c, missing))
