"""Blocking: block sizes, the block-size cap and candidate pairs within blocks.

A record carries one key; two records are compared only when their whole
keys are equal.  Blocks of ``cap`` or more records are dropped whole (they
are the hot keys), which bounds the work per block to ``cap*(cap-1)/2``
pairs and the total to ``(cap-1)/2`` pairs per record.

Plan shape: block sizes come from a partially aggregated ``groupBy`` (a hot
key costs one row per map task), records of oversized blocks are removed
by an inner join with the kept keys (which also carries each block's size)
before any pairing, and the pairing self-join runs on the bounded, kept
blocks only.  The kept keys are checkpointed: a join straight from an aggregate
keeps each hot key's rows in one task, while adaptive execution splits them after
a checkpoint.  Kept blocks have no hot keys, so their members need none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_sizes(keyed: DataFrame, key: str = "block_key") -> DataFrame:
    """``key``, ``size``: records per block key (NULL keys form one block)."""
    return keyed.groupBy(key).agg(F.count("*").alias("size"))


def block_report(keyed: DataFrame, key: str = "block_key", cap: int = 100,
                 unkeyed: str | None = None) -> DataFrame:
    """Every block with ``size``, ``kept`` (size < cap and not the unkeyed value) and ``pairs``."""
    sizes = block_sizes(keyed, key)
    kept = F.col("size") < cap
    if unkeyed is not None:
        kept = kept & ~F.col(key).eqNullSafe(F.lit(unkeyed))
    return sizes.select(
        key, "size", kept.alias("kept"),
        F.when(kept, F.col("size") * (F.col("size") - 1) / 2).otherwise(0).cast("long").alias("pairs"))


def kept_members(keyed: DataFrame, join_key: str, cap: int) -> DataFrame:
    """Records of blocks with 2 to ``cap - 1`` members (blocks that yield pairs)."""
    sizes = block_sizes(keyed, join_key)
    kept = sizes.where((F.col("size") >= 2) & (F.col("size") < cap)).select(join_key, "size")
    return keyed.join(kept.checkpoint(eager=True), join_key)


def candidate_pairs(keyed: DataFrame, id_col: str, join_key: str, cap: int,
                    carry: list[str] | None = None) -> DataFrame:
    """Every unordered pair of records sharing a kept block.

    Returns ``join_key``, ``size``, ``lid < rid`` and, for each carried column
    ``c``, ``l_c`` and ``r_c``.  ``join_key`` must be non-NULL (map a NULL key
    to a sentinel first) so the self-join is a plain equi-join.
    """
    carry = carry or []
    members = kept_members(keyed.select(id_col, join_key, *carry), join_key, cap)
    left = members.select(F.col(join_key), F.col("size"), F.col(id_col).alias("lid"),
                          *[F.col(c).alias(f"l_{c}") for c in carry])
    right = members.select(F.col(join_key).alias("_rkey"), F.col(id_col).alias("rid"),
                           *[F.col(c).alias(f"r_{c}") for c in carry])
    pairs = left.join(right, (F.col(join_key) == F.col("_rkey")) & (F.col("lid") < F.col("rid")))
    return pairs.drop("_rkey")
