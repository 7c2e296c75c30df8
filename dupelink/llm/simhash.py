"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint holds one bit per hash bit: whether most of the text's shingles
have it set.  Texts link when their fingerprints differ in a few bits at most,
and a group is everything that links lead to.

Each distinct fingerprint is compared once, whatever its number of copies.  A
tree of vantage points deals the fingerprints into shards by their distance to
the points.  By the triangle inequality a fingerprint can only link into the
shards whose borders lie within the allowed distance, so it visits just those,
and every linking pair meets in exactly one shard.  Shards report a spanning set
of their links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupelink.operators.components import connected_components
from dupelink.session import checkpoint_root

HASH_SEED = 42
SHARD_SIZE = 8192
SHARD_SAMPLE = 64
# The tree is built in one process from SHARD_SAMPLE fingerprints per shard.
MOST_LEVELS = 14
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, total, BLOCK_SHINGLES):
        block = words[start:start + BLOCK_SHINGLES + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                           for shingle in zip(*(block[i:] for i in range(width)))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str | Column, width: int = 3) -> Column:
    """:func:`fingerprint` as a column (``long``)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints(text)


class VantageTree:
    """A full binary tree: node n has the children 2n (near) and 2n + 1 (far)."""

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 5):
        self.levels = levels
        self.points = np.zeros(1 << levels, np.uint64)
        self.radii = np.full(1 << levels, 32)
        rng, members = np.random.default_rng(seed), {1: sample}
        for node in range(1, 1 << levels):
            own = members.pop(node)
            if len(own) > 1:
                # Of a few candidates, the point that spreads the others most.
                tried = rng.choice(own, min(8, len(own)), replace=False)
                self.points[node] = max(tried, key=lambda p: np.bitwise_count(own ^ p).std())
            distance = np.bitwise_count(own ^ self.points[node]).astype(int)
            if len(own) > 1:
                # The border that halves the members best.
                counts = np.cumsum(np.bincount(distance, minlength=65))
                self.radii[node] = np.abs(2 * counts - len(own)).argmin()
            near = distance <= self.radii[node]
            members[2 * node], members[2 * node + 1] = own[near], own[~near]

    def visits(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, shard and whether it is the row's own shard; only own and later shards."""
        row, node = np.arange(len(prints)), np.ones(len(prints), np.int64)
        own = np.ones(len(prints), bool)
        for _ in range(self.levels):
            past = np.bitwise_count(prints[row] ^ self.points[node]).astype(int) - self.radii[node]
            far = past > 0
            # Reaches over the border: pairs meet in the later shard, so only outward.
            both = ~far & (past > -reach)
            back = far & (past <= reach) & ~own
            row = np.concatenate([row, row[both], row[back]])
            node = np.concatenate([2 * node + far, 2 * node[both] + 1, 2 * node[back]])
            own = np.concatenate([own, np.zeros(both.sum() + back.sum(), bool)])
        return row, node, own


def spanning_links(prints: np.ndarray, own: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links that join all linked fingerprints of one shard, as pairs of places.

    Visitors (not ``own``) aren't compared with each other.  A search from
    each point removes what it reaches, so a dense group costs few links.
    """
    home, guests = np.flatnonzero(own), np.flatnonzero(~own)
    home_prints, guest_prints = prints[home], prints[guests]
    links = []
    while len(home):
        queue = [(home[-1], True)]
        home, home_prints = home[:-1], home_prints[:-1]
        while queue:
            at, is_home = queue.pop()
            near = np.bitwise_count(home_prints ^ prints[at]) <= reach
            if near.any():
                links += [(at, x) for x in home[near]]
                queue += [(x, True) for x in home[near]]
                home, home_prints = home[~near], home_prints[~near]
            if is_home and len(guests):
                near = np.bitwise_count(guest_prints ^ prints[at]) <= reach
                if near.any():
                    links += [(at, x) for x in guests[near]]
                    queue += [(x, False) for x in guests[near]]
                    guests, guest_prints = guests[~near], guest_prints[~near]
    return links


def link_fingerprints(distinct: DataFrame, reach: int) -> DataFrame:
    """Links (``lid``, ``rid``) that join the groups of ``print`` and ``id`` rows."""
    size = distinct.count()
    levels = min(MOST_LEVELS, max(3, math.ceil(math.log2(max(1, size / SHARD_SIZE)))))
    part = min(1.0, (SHARD_SAMPLE << levels) / max(size, 1))
    sample = distinct.select("print").sample(part, seed=11).toPandas()["print"].to_numpy("int64")
    tree = VantageTree(np.sort(sample).view(np.uint64), levels)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, shard, own = tree.visits(batch["print"].to_numpy("int64").view(np.uint64), reach)
            yield pd.DataFrame({"shard": shard, "own": own, "print": batch["print"].to_numpy()[row],
                                "id": batch["id"].to_numpy()[row]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(shard["print"].to_numpy("int64").view(np.uint64),
                               shard["own"].to_numpy(bool), reach)
        ids, places = shard["id"].to_numpy(), np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"lid": ids[places[:, 0]], "rid": ids[places[:, 1]]})

    return (distinct.mapInPandas(deal, "shard long, own boolean, print long, id long")
            .groupBy("shard").applyInPandas(link, "lid long, rid long"))


def _grouped_texts(df: DataFrame, text: str, row_id: str, width: int, reach: int) -> DataFrame:
    """``id``, ``text_key`` (a hash of the text), ``print`` and ``component_id`` of every row."""
    checkpoint_root(df.sparkSession)
    prints = df.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("text_key"),
                       fingerprint_column(text, width).alias("print")).checkpoint()
    distinct = (prints.where(F.col("id").isNotNull())
                .groupBy("print").agg(F.min("id").alias("id")).checkpoint())
    groups = connected_components(distinct.select("id"), link_fingerprints(distinct, reach))
    named = (distinct.join(groups, "id")
             .select("print", F.col("cluster_id").alias("component_id")).checkpoint())
    return prints.join(named, "print", "left")


def near_duplicate_groups(df: DataFrame, text: str = "text", row_id: str = "doc_id",
                          width: int = 3, reach: int = 3) -> DataFrame:
    """``row_id``, ``print`` and ``component_id``, the smallest id reachable by links.

    Texts without words share the fingerprint 0, which links like any other.
    Rows with a null id belong to the group of their fingerprint but never name
    it; a fingerprint that only such rows have gets a null group.
    """
    return _grouped_texts(df, text, row_id, width, reach).select(
        F.col("id").alias(row_id), "print", "component_id")


def drop_near_duplicates(df: DataFrame, text: str = "text", row_id: str = "doc_id",
                         width: int = 3, reach: int = 3) -> DataFrame:
    """``df`` with one document of each group, that of the smallest id.

    Documents without an id are kept.  Texts that share an id are judged each by
    itself; rows that repeat both id and text stay or go together.
    """
    dropped = (_grouped_texts(df, text, row_id, width, reach).where("id != component_id")
               .select(F.col("id").alias("dropped_id"), F.col("text_key").alias("dropped_key")))
    same = (df[row_id] == dropped["dropped_id"]) & (F.xxhash64(df[text]) == dropped["dropped_key"])
    return df.join(dropped, same, "left_anti")
