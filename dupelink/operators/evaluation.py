"""Evaluation of predicted pairs against labelled pairs.

Pairs are compared as ``(lid, rid)`` exactly as given, so a reversed label
is a different pair.  Repeated rows count once in tp/fp/fn; ``reported``
counts predicted rows.  Every metric comes out of one tagged union and one
``groupBy(lid, rid)`` (a single shuffle with map-side combine) followed by
one global aggregate; ratios with a zero denominator are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["reported", "tp", "fp", "fn", "recall", "precision", "f1"]


def tag_pairs(pred: DataFrame, truth: DataFrame, pred_cols: list[str] | None = None) -> DataFrame:
    """One row per distinct pair: ``lid``, ``rid``, ``n_pred`` (predicted rows), ``labelled``,
    plus ``max`` of any extra predicted columns (such as a score)."""
    pred_cols = pred_cols or []
    p = pred.select("lid", "rid", F.lit(1).alias("_p"), F.lit(0).alias("_t"),
                    *[F.col(c) for c in pred_cols])
    t = truth.select("lid", "rid", F.lit(0).alias("_p"), F.lit(1).alias("_t"),
                     *[F.lit(None).cast(pred.schema[c].dataType).alias(c) for c in pred_cols])
    return (p.unionByName(t).groupBy("lid", "rid")
            .agg(F.sum("_p").alias("n_pred"), (F.max("_t") > 0).alias("labelled"),
                 *[F.max(c).alias(c) for c in pred_cols]))


def _ratios(tp: Column, fp: Column, fn: Column) -> list[Column]:
    recall = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    precision = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return [recall.alias("recall"), precision.alias("precision"), f1.alias("f1")]


def metrics_from_counts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add recall, precision and F1 to rows holding ``reported``, ``tp``, ``fp``, ``fn``."""
    keep = keep or []
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return df.select(*keep, F.col("reported").cast("long").alias("reported"),
                     tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                     fn.cast("long").alias("fn"), *_ratios(tp, fp, fn))


def evaluate_pairs(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: reported, tp, fp, fn, recall, precision, f1."""
    tagged = tag_pairs(pred, truth)
    is_pred = F.col("n_pred") > 0
    counts = tagged.agg(
        F.coalesce(F.sum("n_pred"), F.lit(0)).alias("reported"),
        F.count_if(is_pred & F.col("labelled")).alias("tp"),
        F.count_if(is_pred & ~F.col("labelled")).alias("fp"),
        F.count_if(~is_pred & F.col("labelled")).alias("fn"))
    return metrics_from_counts(counts)


def true_positives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    tagged = tag_pairs(pred, truth)
    return tagged.where((F.col("n_pred") > 0) & F.col("labelled")).select("lid", "rid")


def false_positives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    tagged = tag_pairs(pred, truth)
    return tagged.where((F.col("n_pred") > 0) & ~F.col("labelled")).select("lid", "rid")


def false_negatives(pred: DataFrame, truth: DataFrame) -> DataFrame:
    tagged = tag_pairs(pred, truth)
    return tagged.where((F.col("n_pred") == 0) & F.col("labelled")).select("lid", "rid")


def threshold_sweep(scored: DataFrame, truth: DataFrame, thresholds: list[float]) -> DataFrame:
    """Metrics at each threshold over distinct scored candidate pairs ``(lid, rid, score)``.

    One pass: each pair is tagged once, then one global aggregate takes a
    conditional count per threshold, and the wide row is unpivoted.
    """
    tagged = tag_pairs(scored.where(F.col("score").isNotNull()), truth, ["score"])
    is_pred = F.col("n_pred") > 0
    aggs = [F.count_if(F.col("labelled")).alias("labels")]
    for i, t in enumerate(thresholds):
        hit = is_pred & (F.col("score") >= F.lit(t))
        aggs += [F.coalesce(F.sum(F.when(hit, F.col("n_pred"))), F.lit(0)).alias(f"rep{i}"),
                 F.count_if(hit & F.col("labelled")).alias(f"tp{i}"),
                 F.count_if(hit & ~F.col("labelled")).alias(f"fp{i}")]
    wide = tagged.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"rep{i}").alias("reported"),
                 F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                 (F.col("labels") - F.col(f"tp{i}")).alias("fn"))
        for i, t in enumerate(thresholds)])).alias("r")
    long = wide.select(rows).select("r.*")
    return metrics_from_counts(long, keep=["threshold"])


def best_threshold(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """The threshold among the distinct candidate scores with the highest F1 (ties to larger).

    Pairs are tagged once, then reduced to one row per distinct score; the
    cumulative counts over scores run on that small table (its size is the
    number of distinct scores, not the number of pairs).
    """
    from pyspark.sql import Window

    tagged = tag_pairs(scored.where(F.col("score").isNotNull()), truth, ["score"])
    # Label-only pairs carry a NULL score and form one extra group.
    per_score = (tagged.groupBy("score")
                 .agg(F.coalesce(F.sum("n_pred"), F.lit(0)).alias("rows"),
                      F.count_if((F.col("n_pred") > 0) & F.col("labelled")).alias("hits"),
                      F.count_if((F.col("n_pred") > 0) & ~F.col("labelled")).alias("misses"),
                      F.count_if(F.col("labelled")).alias("labels")))
    everything = Window.partitionBy()
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_score.select(
        "score", F.sum("labels").over(everything).alias("all_labels"),
        F.sum("rows").over(w).alias("reported"), F.sum("hits").over(w).alias("tp"),
        F.sum("misses").over(w).alias("fp"))
    with_fn = (cumulative.where(F.col("score").isNotNull())
               .select(F.col("score").alias("threshold"), "reported", "tp", "fp",
                       (F.col("all_labels") - F.col("tp")).alias("fn")))
    scored_rows = metrics_from_counts(with_fn, keep=["threshold"]).where(F.col("f1").isNotNull())
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").desc())
    return (scored_rows.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .drop("_r"))


def cap_sweep(matched: DataFrame, confirmed: DataFrame, truth: DataFrame, sizes: DataFrame,
              caps: list[int]) -> DataFrame:
    """Metrics of matching for several block-size caps, in one pass.

    ``matched`` holds every match under the largest cap and ``confirmed`` those that
    ``truth`` lists, both with their block's ``size``; a match counts under cap ``c``
    when its block has fewer than ``c`` records.  Matches are counted where they are
    made and never shuffled.  The number of candidates follows from ``sizes``, the
    ``size`` of every block, as records have unique ids and one block each.
    """
    tag = lambda df, kind, size: df.select(F.lit(kind).alias("kind"), size.alias("size"))
    tagged = (tag(matched, "match", F.col("size")).unionByName(tag(confirmed, "confirmed", F.col("size")))
              .unionByName(tag(truth.select("lid", "rid").distinct(), "label", F.lit(None).cast("long"))))
    aggs = [F.count_if(F.col("kind") == "label").alias("labels")]
    for i, c in enumerate(caps):
        under = lambda kind: F.count_if((F.col("kind") == kind) & (F.col("size") < F.lit(c)))
        aggs += [under("match").alias(f"rep{i}"), under("confirmed").alias(f"tp{i}"),
                 (under("match") - under("confirmed")).alias(f"fp{i}")]
    pairs = F.expr("size * (size - 1) div 2")
    candidates = sizes.agg(*[F.coalesce(F.sum(F.when(F.col("size") < F.lit(c), pairs)), F.lit(0)).alias(f"cand{i}")
                             for i, c in enumerate(caps)])
    # One row each.
    wide = tagged.agg(*aggs).crossJoin(candidates)
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(c)).cast("long").alias("cap"), F.col(f"cand{i}").alias("candidates"),
                 F.col(f"rep{i}").alias("reported"), F.col(f"tp{i}").alias("tp"),
                 F.col(f"fp{i}").alias("fp"), (F.col("labels") - F.col(f"tp{i}")).alias("fn"))
        for i, c in enumerate(caps)])).alias("r")
    long = wide.select(rows).select("r.*")
    return metrics_from_counts(long, keep=["cap", F.col("candidates").cast("long").alias("candidates")])


def label_checks(labels: DataFrame, ids: DataFrame) -> DataFrame:
    """Validate labelled pairs against the table they label.

    One row per distinct ``(lid, rid)`` as given: ``copies`` (rows with that
    pair), ``reversed`` (lid > rid), ``self`` (lid = rid), ``lid_known`` and
    ``rid_known`` (the id is a row of ``ids``, one column of unique ids) and
    ``mirrored`` (the pair ``(rid, lid)`` is labelled too).  Copies are
    counted with a partial aggregate, and the id look-ups are equi-joins, so a
    hot label id is split by adaptive skew handling rather than held whole.
    """
    pairs = labels.groupBy("lid", "rid").agg(F.count("*").alias("copies"))
    id_col = ids.columns[0]
    lk = ids.select(F.col(id_col).alias("lid"), F.lit(True).alias("lid_known"))
    rk = ids.select(F.col(id_col).alias("rid"), F.lit(True).alias("rid_known"))
    mirror = pairs.select(F.col("rid").alias("lid"), F.col("lid").alias("rid"),
                          F.lit(True).alias("mirrored"))
    out = pairs.join(lk, "lid", "left").join(rk, "rid", "left").join(mirror, ["lid", "rid"], "left")
    return out.select("lid", "rid", "copies", (F.col("lid") > F.col("rid")).alias("reversed"),
                      (F.col("lid") == F.col("rid")).alias("self"),
                      F.coalesce("lid_known", F.lit(False)).alias("lid_known"),
                      F.coalesce("rid_known", F.lit(False)).alias("rid_known"),
                      F.coalesce("mirrored", F.lit(False)).alias("mirrored"))
