"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector's offset from the centre of all vectors is turned by a random rotation
and only the signs of its components are kept, packed into bits, with two numbers:
the offset's length and how well the signs point its way.  From these the inner
product with a query is estimated by counting bits, and its error is bounded.  Only
vectors whose bound lets them into a query's best are measured exactly.

Queries go over the index in blocks of bounded size, and what a block finds is written
before the next one is fetched, so the driver holds one block at a time.  Each task keeps
the best few per query, so what is shuffled does not grow with the vectors in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupelink.session import scratch_dir

BLOCK_QUERIES = 1024
QUERY_BITS = 4
# Standard errors of the estimate that a bound allows for.
CERTAINTY = 3.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def pack(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.pad(signs, ((0, 0), (0, -signs.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def build_index(df: DataFrame, vector: str, row_id: str) -> DataFrame:
    """``id``, ``vector``, packed ``code``, ``length`` and ``fit`` of every usable vector.

    Vectors that are null or zero, hold a null or non-finite component, or differ
    in size from most others take no part, nor do rows without an id.
    """
    value = F.col(vector).cast("array<double>")
    usable = (df.select(F.col(row_id).cast("long").alias("id"), value.alias("vector"))
              .where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
                     & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    usable = usable.where(F.size("vector") == size)
    means = (usable.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x"))
             .orderBy("at").collect())
    center = np.array([row["x"] for row in means]) if means else np.zeros(size)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(size)
        for batch in batches:
            if len(batch):
                turned = (np.stack(batch["vector"]) - center) @ turn
                length = np.linalg.norm(turned, axis=1)
                fit = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / math.sqrt(size)
                yield batch.assign(code=[c.tobytes() for c in pack(turned > 0)], length=length,
                                   fit=np.where(length > 0, fit, 1.0))

    index = usable.mapInPandas(encode, "id long, vector array<double>, code binary, length double, fit double")
    index = index.checkpoint()
    return index.withMetadata("vector", {"center": center.tolist()})


class QueryBlock:
    """Some queries, ready to be held against batches of the index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, center: np.ndarray):
        self.ids, self.vectors, self.size = ids, vectors, vectors.shape[1]
        turned = (vectors - center) @ rotation(self.size)
        self.lengths = np.linalg.norm(turned, axis=1)
        units = turned / np.maximum(self.lengths, 1e-300)[:, None]
        # Components as small whole numbers, one plane of bits for each binary digit.
        self.low = units.min(axis=1)
        self.step = np.maximum(units.max(axis=1) - self.low, 1e-12) / (2**QUERY_BITS - 1)
        digits = np.rint((units - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [pack((digits >> bit & 1).astype(bool)) for bit in range(QUERY_BITS)]
        self.sums = units.sum(axis=1)

    def least_distances(self, i: int, codes: np.ndarray, length: np.ndarray, fit: np.ndarray
                        ) -> tuple[np.ndarray, np.ndarray]:
        """Estimates and lower bounds of the squared distances to query ``i``."""
        counted = sum(np.bitwise_count(codes & plane[i]).sum(axis=1, dtype=np.int64) << bit
                      for bit, plane in enumerate(self.planes))
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        product = 2 * (self.low[i] * ones + self.step[i] * counted) - self.sums[i]
        cosine = product / math.sqrt(self.size) / fit
        error = CERTAINTY * (np.sqrt(np.maximum(0, 1 - fit**2) / max(1, self.size - 1)) + self.step[i] / 3) / fit
        squares, both = length**2 + self.lengths[i]**2, 2 * length * self.lengths[i]
        return squares - both * cosine, squares - both * (cosine + error)

    def scan(self, batches: Iterator[pd.DataFrame], k: int) -> pd.DataFrame:
        """The ``k`` nearest to each query in the batches."""
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(self.ids)
        for batch in batches:
            if not len(batch):
                continue
            ids, vectors = batch["id"].to_numpy(), np.stack(batch["vector"])
            codes = np.frombuffer(b"".join(batch["code"]), np.uint64).reshape(len(batch), -1)
            length, fit = batch["length"].to_numpy(), batch["fit"].to_numpy()
            for i, query in enumerate(self.ids):
                guess, least = self.least_distances(i, codes, length, fit)
                guess[ids == query] = least[ids == query] = math.inf
                measure = lambda at: np.sqrt(((vectors[at] - self.vectors[i])**2).sum(axis=1))
                first = np.argpartition(guess, k)[:k] if len(guess) > k else np.arange(len(guess))
                first = first[guess[first] < math.inf]
                known = np.sort(np.concatenate([best[i][0], measure(first)]))
                limit = known[k - 1] if len(known) >= k else math.inf
                near = np.flatnonzero((least <= limit**2) & (least < math.inf))
                distance = np.concatenate([best[i][0], measure(near)])
                found = np.concatenate([best[i][1], ids[near]])
                order = np.lexsort((found, distance))[:k]
                best[i] = distance[order], found[order]
        return pd.DataFrame({"query": np.repeat(self.ids, [len(d) for d, _ in best]),
                             "id": np.concatenate([f for _, f in best]),
                             "distance": np.concatenate([d for d, _ in best])})


def search(index: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``distance`` of the ``k`` nearest to each query.

    Queries are the rows of the index that ``is_query`` picks; a query is never its
    own neighbour.  Of equal distances the smaller id comes first.
    """
    center = np.array(index.schema["vector"].metadata["center"])
    queries = index.where(is_query).select("id", "vector")
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    folder, written = scratch_dir(index.sparkSession, "nearest"), False
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        if len(rows):
            block = QueryBlock(rows["id"].to_numpy(), np.stack(rows["vector"]), center)
            found = index.mapInPandas(lambda batches, block=block: iter([block.scan(batches, k)]),
                                      "query long, id long, distance double")
            found.write.mode("append").parquet(folder)
            written = True
    if not written:
        return index.select(F.col("id").alias("query"), F.lit(1).alias("rank"), "id",
                            F.col("length").alias("distance")).limit(0)
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    return (index.sparkSession.read.parquet(folder).withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k).select("query", "rank", "id", "distance"))
