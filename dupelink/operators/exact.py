"""Exact duplicates: first occurrences, pair listings and deduplication.

Rows repeat each other when a grouping key (a digest of the compared text)
is equal.  The first occurrence of a group is the row with the smallest
``order`` tuple.  Every operator here is skew-safe: group heads come from a
partially aggregated ``min``/``min_by`` (map-side combine, so a group
holding a third of all rows costs one row per map task in the shuffle),
and are checkpointed before the join back to the rows, in which adaptive
execution then splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(ts: Column | None, id_col: Column) -> Column:
    """``(ts, id)`` packed into one ``DECIMAL(38,0)`` that sorts like the pair.

    A single fixed-width key lets ``min``/``min_by`` run as a hash aggregate
    (a struct key would force a sort-based aggregate).
    """
    id_part = id_col.cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    if ts is None:
        return id_part.cast("decimal(38,0)")
    # Rows without a time (a CSV file may lack the column) count as the oldest.
    micros = F.coalesce(F.unix_micros(ts), F.lit(0)).cast("decimal(20,0)")
    return (micros * F.lit(str(10**19)).cast("decimal(20,0)") + id_part).cast("decimal(38,0)")


def group_heads(df: DataFrame, key: str, order: list[str], id_col: str,
                duplicated_only: bool = True) -> DataFrame:
    """One row per group: ``key``, ``first_id`` (smallest ``(order..., id)``) and ``copies``.

    ``order`` is empty (first = smallest id) or one timestamp column.  The
    key must be non-NULL.
    """
    okey = order_key(F.col(order[0]) if order else None, F.col(id_col))
    heads = df.groupBy(key).agg(F.min_by(F.col(id_col), okey).alias("first_id"),
                                F.count("*").alias("copies"))
    if duplicated_only:
        heads = heads.where(F.col("copies") > 1)
    return heads


def first_occurrence_pairs(df: DataFrame, key: str, id_col: str, order: list[str],
                           keep: list[str] | None = None) -> DataFrame:
    """``(lid, rid)`` for every non-first row of each group, ``lid`` the group's first id.

    The key must be non-NULL (filter NULL inputs before computing it).
    Checkpoints the narrow keyed rows (needs ``spark.checkpoint.dir``).
    ``keep`` names columns of the later row to carry (for example its
    ordering columns, used to number the listing).
    """
    keep = [c for c in (keep or []) if c != id_col]
    # The narrow keyed rows feed both the group heads and the join back;
    # pinning them avoids scanning and hashing the wide text twice.
    narrow = df.select(key, id_col, *dict.fromkeys(order + keep)).checkpoint(eager=True)
    # Pinned heads meet the rows through a shuffle of their own, so that a hot
    # key's rows can be split among tasks; an aggregate there would prevent it.
    heads = group_heads(narrow, key, order, id_col).select(key, "first_id").checkpoint(eager=True)
    joined = narrow.select(key, id_col, *keep).join(heads, key)
    return joined.where(F.col(id_col) != F.col("first_id")).select(
        F.col("first_id").alias("lid"), F.col(id_col).alias("rid"), *[F.col(c) for c in keep])


def keep_first(df: DataFrame, key: Column, order: list[str], keep_null: str | None = None) -> DataFrame:
    """The first row of every group, all columns unchanged.

    ``order`` is an id column, or a timestamp column and an id column.  Keys and order
    alone tell which rows stay; whole rows are then fetched by a hash join, without
    being sorted or aggregated.  Where several rows of a group come first alike (an id
    that repeats), one of them stays, so only those few are aggregated whole.
    When ``keep_null`` names an input column, rows where it is NULL are all
    kept and take no part in grouping; ``key`` must be non-NULL otherwise.
    """
    cols = df.columns
    grouped = df if keep_null is None else df.where(F.col(keep_null).isNotNull())
    place = F.coalesce(order_key(F.col(order[0]) if len(order) > 1 else None, F.col(order[-1])),
                       F.lit(-1).cast("decimal(38,0)"))  # rows without an id come first
    keyed = grouped.select(key.alias("_key"), place.alias("_place"), F.struct(*cols).alias("_row"))
    heads = (keyed.groupBy("_key", "_place").agg(F.count("*").alias("_alike"))
             .groupBy("_key").agg(F.min_by("_alike", "_place").alias("_alike"), F.min("_place").alias("_place"))
             .checkpoint(eager=True))
    fetch = lambda which: keyed.join(heads.where(which).hint("shuffle_hash"), ["_key", "_place"])
    kept = fetch("_alike = 1").select("_row.*")
    if not heads.where("_alike > 1").isEmpty():
        alike = fetch("_alike > 1").groupBy("_key").agg(F.min_by("_row", F.to_json("_row")).alias("_row"))
        kept = kept.unionByName(alike.select("_row.*"))
    if keep_null is not None:
        kept = kept.unionByName(df.where(F.col(keep_null).isNull()))
    return kept


def duplicate_groups(df: DataFrame, key: str, id_col: str, order: list[str]) -> DataFrame:
    """Groups of two or more rows: ``key``, ``first_id``, sorted member ``ids``, ``copies``.

    The member list of a group is one array in one output row, so a group
    must fit in a row; partial aggregation still spreads the collection over
    the map tasks.
    """
    okey = order_key(F.col(order[0]) if order else None, F.col(id_col))
    return (df.groupBy(key)
            .agg(F.min_by(F.col(id_col), okey).alias("first_id"),
                 F.array_sort(F.collect_list(id_col)).alias("ids"),
                 F.count("*").alias("copies"))
            .where(F.col("copies") > 1))
