"""Whitening of whole-number vectors, with covariances from sums of squares alone.

The covariance of two dimensions is half of what the square of their sum has over
their own squares.  So one pass over the vectors adds up the centred squares of every
dimension and of every sum of two dimensions.  All of these are whole numbers and are
added exactly, at any number of rows; only the finished covariances become floating
point.  Their eigenvectors and eigenvalues turn each vector into uncorrelated
components of variance one.

The model has one number per pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 16
# Squares of differences up to this are added as 64-bit numbers, longer ones as Python's.
SMALL = 1 << 20


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _sums(vectors: DataFrame, size: int) -> list[int]:
    """The sum of every dimension."""
    totals = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).collect())
    found = {row["at"]: int(row["total"]) for row in totals}
    return [found[i] for i in range(size)]


def _square_sums(vectors: DataFrame, centers: np.ndarray) -> dict[tuple[int, int], int]:
    """For dimensions ``i <= j``: the sum of squares of ``x_i - c_i``, or of both differences added if ``i < j``."""
    size = len(centers)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(size - i, object) for i in range(size)]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"], size) - centers
            if np.abs(x).max() > SMALL:
                x = x.astype(object)
            for i in range(size):
                both = x[:, i:] + x[:, i:i + 1]
                both[:, 0] = x[:, i]
                total[i] += (both * both).sum(axis=0)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(x)) for x in np.concatenate(total)], pa.decimal128(38, 0))], ["i", "j", "total"])

    rows = (vectors.mapInArrow(squares, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    return {(row["i"], row["j"]): int(row["total"]) for row in rows}


def covariances(rows: int, sums: list[int], centers: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance of all dimensions, from exact sums; each entry is rounded once."""
    size = len(sums)
    # What is left of each sum once the whole-number centres are taken off.
    rest = [s - rows * c for s, c in zip(sums, centers)]

    def spread(i: int, j: int) -> int:
        """``rows**2`` times the variance of a dimension, or of the sum of two."""
        return rows * squares[i, j] - (rest[i] if i == j else rest[i] + rest[j])**2

    own = [spread(i, i) for i in range(size)]
    matrix = np.empty((size, size))
    for i in range(size):
        matrix[i, i] = Fraction(own[i], rows**2)
        for j in range(i + 1, size):
            matrix[i, j] = matrix[j, i] = Fraction(spread(i, j) - own[i] - own[j], 2 * rows**2)
    return matrix


@dataclass
class Whitening:
    """Means and axes of a set of vectors; the axes are scaled to variance one."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __post_init__(self):
        self.centers = [round(Fraction(s, max(self.rows, 1))) for s in self.sums]
        self.rest = [s - self.rows * c for s, c in zip(self.sums, self.centers)]

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        means = np.array([float(Fraction(r, self.rows)) for r in self.rest])
        return (vectors - np.array(self.centers, np.int64) - means) @ self.axes

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The sum over dimensions of ``(rows * x - sum)**2``, exactly."""
        x = (vectors - np.array(self.centers, np.int64)).astype(object)
        off = x * self.rows - np.array(self.rest, object)
        return [Decimal(int(d)) for d in (off * off).sum(axis=1)]

    def apply(self, vector: str | Column) -> Column:
        """``deviation decimal(38,0)`` and the ``whitened`` components of a vector; null for null."""
        size = len(self.sums)

        @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
        def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                x = _matrix(batch.drop_null(), size)
                found = pa.StructArray.from_arrays(
                    [pa.array(self.deviations(x), pa.decimal128(38, 0)),
                     pa.array(list(self.whiten(x)), pa.list_(pa.float64()))], ["deviation", "whitened"])
                place = np.cumsum(batch.is_valid().to_numpy(zero_copy_only=False)) - 1
                yield found.take(pa.array(place, mask=batch.is_null().to_numpy(zero_copy_only=False)))

        return applied(vector)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    size, count = len(model.sums), model.axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            w = np.column_stack([model.whiten(_matrix(batch["vector"], size)), np.ones(batch.num_rows)])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    rows = vectors.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    found = np.zeros((count + 1)**2)
    for at, total in rows:
        found[at] = total / model.rows
    found = found.reshape(count + 1, count + 1)
    means = found[:-1, -1]
    return float(np.abs(found[:-1, :-1] - np.outer(means, means) - np.eye(count)).max(initial=0.0))


def fit_whitening(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn from each distinct ``array<long>`` once, by falling variance.

    Vectors must be of one size; null ones take no part.  Directions in which the
    vectors don't differ have no component, so with no vectors, or equal ones only,
    there is none.
    """
    vectors = df.select(F.col(f"`{vector}`").alias("vector")).where("vector IS NOT NULL").distinct().checkpoint()
    found = vectors.agg(F.count("vector").alias("rows"), F.max(F.size("vector")).alias("size"),
                        F.min(F.size("vector")).alias("least")).first()
    rows, size = found["rows"], found["size"] or 0
    if size != (found["least"] or 0):
        raise ValueError(f"vectors have {found['least']} to {size} dimensions")
    sums = _sums(vectors, size)
    model = Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0))
    if rows < 2:
        return model
    matrix = covariances(rows, sums, model.centers, _square_sums(vectors, np.array(model.centers, np.int64)))
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1], axes[:, ::-1]
    real = values[:components] > max(values[0], 0) * size * np.finfo(float).eps
    values, axes = values[:components][real], axes[:, :components][:, real]
    # Either direction of an axis is right; the largest entry is made positive, so reruns agree.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])
    model.axes, model.explained = axes / np.sqrt(values), values / np.trace(matrix)
    model.identity_error = _identity_error(vectors, model)
    return model
