"""Set similarity scores over token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def braun_blanquet(a: Column, b: Column) -> Column:
    """|A and B| / max(|A|, |B|): the pair score of both matchers.

    Not Jaccard: sets ``{a, b}`` and ``{a, c}`` score 0.5.  NULL when both
    sets are empty.
    """
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.try_divide(shared, F.greatest(F.size(a), F.size(b)).cast("double"))


def jaccard(a: Column, b: Column) -> Column:
    """|A and B| / |A or B|; NULL when both sets are empty."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.try_divide(shared.cast("double"), union.cast("double"))
