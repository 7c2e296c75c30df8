"""The two matchers: keyed records, candidate pairs, scores and ranks.

Title matching keys each title by its raw pattern features (a NULL key is a
block of its own) and keeps pairs scoring at least 0.5.  Offer matching
keys each offer by brands, model shapes and colours of its cleaned name and
brand (rows keyed '' never pair) and keeps pairs scoring at least 0.7.
Both drop blocks of 100 or more records whole and score pairs by
``braun_blanquet`` over lower-cased whitespace tokens of the raw text.

The keyed table is checkpointed once: block sizes and the pairing join both
read it, and recomputing the 140-rule cleaning for each would double the
costliest step of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupelink.functions.features import collapse_key, offer_key_from_clean, title_features, with_clean_fields
from dupelink.functions.rules import ALIASES, BLOCK_CAP, OFFER_THRESHOLD, TITLE_THRESHOLD
from dupelink.functions.similarity import braun_blanquet
from dupelink.functions.text import token_set
from dupelink.operators.blocking import block_report, candidate_pairs
from dupelink.operators.numbering import global_row_number
from dupelink.operators.partitioning import spread_input

# Join key standing in for the NULL title key; no title feature can contain it.
NULL_KEY_SENTINEL = "\u0000"


def title_keys(titles: DataFrame, *keep: str) -> DataFrame:
    """``id``, ``block_key`` (NULL for titles without features) and the ``keep`` columns.

    The feature array gets a projection of its own: the key reads it twice
    (emptiness test and value), and expressions holding lambda functions are
    not shared by subexpression elimination.
    """
    narrow = spread_input(titles.select("id", "title", *keep))
    feats = narrow.select("id", *keep, title_features(F.col("title")).alias("_f"))
    return feats.select("id", *keep, collapse_key(F.col("_f"), empty_as_null=True).alias("block_key"))


def keyed_titles(titles: DataFrame) -> DataFrame:
    """``id``, ``block_key`` (nullable), ``join_key`` (non-NULL) and ``tokens``."""
    keyed = title_keys(titles.select("id", "title", token_set(F.col("title")).alias("tokens")), "tokens")
    return keyed.withColumn("join_key", F.coalesce(F.col("block_key"), F.lit(NULL_KEY_SENTINEL)))


def keyed_offers(offers: DataFrame, with_tokens: bool = True, extra: list[str] | None = None,
                 aliases: list[tuple[str, list[str]]] = ALIASES) -> DataFrame:
    """``id``, ``block_key`` (never NULL, '' when unkeyed), optionally ``tokens``, and any
    ``extra`` offer columns to carry along; ``aliases`` are the rules that clean the text."""
    extra = list(extra or [])
    base_cols = ["id", "name", "brand"] + [c for c in extra if c not in ("id", "name", "brand")]
    clean = with_clean_fields(spread_input(offers.select(*base_cols)), aliases=aliases)
    cols = [F.col("id"), offer_key_from_clean(F.col("clean_name"), F.col("clean_brand")).alias("block_key")]
    if with_tokens:
        cols.append(token_set(F.col("name")).alias("tokens"))
    return clean.select(*cols, *[F.col(c) for c in extra])


def pin(df: DataFrame) -> DataFrame:
    """Materialise a table that several branches of a job read."""
    return df.checkpoint(eager=True)


def scored_candidates(keyed: DataFrame, join_key: str, cap: int = BLOCK_CAP,
                      skip_key: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """``lid``, ``rid``, ``block_key``, ``size``, ``score`` for every pair in a kept block,
    plus ``l_c`` and ``r_c`` for each carried column ``c``."""
    carry = list(carry or [])
    usable = keyed if skip_key is None else keyed.where(F.col(join_key) != F.lit(skip_key))
    pairs = candidate_pairs(usable, "id", join_key, cap, carry=["tokens", *carry])
    sides = [F.col(f"{s}_{c}") for c in carry for s in ("l", "r")]
    return pairs.select("lid", "rid", F.col(join_key).alias("block_key"), "size",
                        braun_blanquet(F.col("l_tokens"), F.col("r_tokens")).alias("score"),
                        *sides)


def title_candidates(titles: DataFrame, cap: int = BLOCK_CAP) -> DataFrame:
    keyed = pin(keyed_titles(titles))
    return scored_candidates(keyed, "join_key", cap)


def offer_candidates(offers: DataFrame, cap: int = BLOCK_CAP, keyed: DataFrame | None = None,
                     carry: list[str] | None = None) -> DataFrame:
    keyed = keyed if keyed is not None else pin(keyed_offers(offers, extra=carry))
    return scored_candidates(keyed, "block_key", cap, skip_key="", carry=carry)


def threshold(scored: DataFrame, t: float, keep_all: bool = False) -> DataFrame:
    """Pairs with a non-NULL score of at least ``t``."""
    kept = scored.where(F.col("score") >= F.lit(t))
    return kept if keep_all else kept.select("lid", "rid", "score")


def rank_matches(matches: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties to the larger lid, then larger rid."""
    order = [F.col("score").desc(), F.col("lid").desc(), F.col("rid").desc()]
    return global_row_number(matches, order, "rank", start=1)


def match_titles_df(titles: DataFrame, t: float = TITLE_THRESHOLD, cap: int = BLOCK_CAP) -> DataFrame:
    """Title matches ``lid, rid, score`` (unranked)."""
    return threshold(title_candidates(titles, cap), t)


def match_offers_df(offers: DataFrame, t: float = OFFER_THRESHOLD, cap: int = BLOCK_CAP,
                    keyed: DataFrame | None = None) -> DataFrame:
    """Offer matches ``lid, rid, score`` (unranked)."""
    return threshold(offer_candidates(offers, cap, keyed), t)


def title_block_report(titles: DataFrame, cap: int = BLOCK_CAP) -> DataFrame:
    return block_report(title_keys(titles), "block_key", cap)


def offer_block_report(offers: DataFrame, cap: int = BLOCK_CAP) -> DataFrame:
    """Every product block with size, kept and pairs.

    The keyed table is pinned first: reports filter on ``block_key``, and a
    filter on a computed column would be pushed below the projection and
    repeat the cleaning inside the filter.
    """
    keyed = pin(keyed_offers(offers, with_tokens=False))
    return block_report(keyed, "block_key", cap, unkeyed="")
