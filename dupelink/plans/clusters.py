"""Cluster jobs: offers grouped into products by connected components.

Fuzzy matches only link offers of one kept block (fewer than 100 offers),
so match clusters stay small; exact-copy edges can join larger groups, and
every per-cluster figure is a partially aggregated ``groupBy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.operators.components import connected_components
from dupelink.plans.exact import exact_record_pairs
from dupelink.plans.matching import keyed_offers, match_offers_df, offer_candidates, pin, threshold
from dupelink.plans.offers import NEW_OFFER_CUTOFF
from dupelink.functions.rules import OFFER_THRESHOLD
from dupelink.sources.tables import offer_labels, offers


def offer_clusters_df(offers_df: DataFrame) -> DataFrame:
    return connected_components(offers_df.select("id"), match_offers_df(offers_df).select("lid", "rid"))


def offer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, cluster_id, size``: connected components of the offer matches."""
    return offer_clusters_df(offers(spark, tables_dir))


def redirect_product_ids(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = NEW_OFFER_CUTOFF) -> DataFrame:
    """``old_id, product_id, offers, moved, merged``: where each product known before ``cutoff`` went.

    It continues in the current product that holds most of its offers, ties to the smallest
    id.  ``moved`` counts its offers that are now elsewhere, and ``merged`` the earlier
    products that continue in the same one.
    """
    table = offers(spark, tables_dir)
    keyed = pin(keyed_offers(table, extra=["loaded_at"]))
    before, now = (connected_components(k.select("id"), match_offers_df(table, keyed=k).select("lid", "rid"))
                   for k in (keyed.where(F.col("loaded_at") < F.lit(cutoff)), keyed))
    shared = (before.select("id", F.col("cluster_id").alias("old_id"))
              .join(now.select("id", F.col("cluster_id").alias("product_id")), "id")
              .groupBy("old_id", "product_id").agg(F.count("*").alias("offers")))
    most = F.min(F.struct((-F.col("offers")).alias("fewer"), "product_id"))
    kept = pin(shared.groupBy("old_id").agg(most.alias("most"), F.sum("offers").alias("offers")).select(
        "old_id", "most.product_id", "offers", (F.col("offers") + F.col("most.fewer")).alias("moved")))
    merged = pin(kept.groupBy("product_id").agg(F.count("*").alias("merged")))
    return kept.join(merged, "product_id").select("old_id", "product_id", "offers", "moved", "merged")


def resolved_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product: exact copies and fuzzy matches merged, with a representative
    (earliest loaded, ties to smaller id) and summary figures."""
    o = offers(spark, tables_dir)
    edges = (exact_record_pairs(o).select("lid", "rid")
             .unionByName(match_offers_df(o).select("lid", "rid")))
    clusters = connected_components(o.select("id"), edges)
    members = o.join(clusters.select("id", "cluster_id"), "id")
    valid_price = F.when(~F.isnan("price"), F.col("price"))
    rep = F.min_by(F.struct("id", "name", "brand", "price"), F.struct("loaded_at", "id"))
    agg = members.groupBy("cluster_id").agg(
        rep.alias("rep"), F.count("*").alias("members"),
        F.count_distinct("shop_id").alias("shops"),
        F.min(valid_price).alias("min_price"), F.max(valid_price).alias("max_price"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return agg.select("cluster_id", F.col("rep.id").alias("representative_id"),
                      F.col("rep.name").alias("name"), F.col("rep.brand").alias("brand"),
                      F.col("rep.price").alias("price"), "members", "shops", "min_price",
                      "max_price", "first_loaded_at", "last_loaded_at")


def evaluate_offer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the pairs implied by offer clusters, without listing those pairs.

    A cluster of k offers implies k(k-1)/2 pairs; a distinct label (a, b) is
    implied exactly when a < b and both share a cluster.  So reported,
    tp, fp and fn follow from cluster sizes and one join of the labels.
    """
    clusters = offer_clusters(spark, tables_dir)
    labels = offer_labels(spark, tables_dir).distinct()
    lc = clusters.select(F.col("id").alias("lid"), F.col("cluster_id").alias("lc"))
    rc = clusters.select(F.col("id").alias("rid"), F.col("cluster_id").alias("rc"))
    judged = labels.join(lc, "lid", "left").join(rc, "rid", "left")
    hit = (F.col("lid") < F.col("rid")) & (F.col("lc") == F.col("rc"))
    label_counts = judged.agg(F.count("*").alias("labels"),
                              F.count_if(F.coalesce(hit, F.lit(False))).alias("tp"))
    implied = (clusters.groupBy("cluster_id").agg(F.first("size").alias("k"))
               .agg(F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long")
                    .alias("reported")))
    tagged = (implied.select("reported", F.lit(0).alias("labels"), F.lit(0).alias("tp"))
              .unionByName(label_counts.select(F.lit(0).cast("long").alias("reported"), "labels", "tp")))
    counts = tagged.agg(F.sum("reported").alias("reported"), F.sum("labels").alias("labels"),
                        F.sum("tp").alias("tp"))
    tp, fp, fn = F.col("tp"), F.col("reported") - F.col("tp"), F.col("labels") - F.col("tp")
    recall = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    precision = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    return counts.select(
        F.col("reported").cast("long").alias("reported"), tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"), fn.cast("long").alias("fn"), recall.alias("recall"),
        precision.alias("precision"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def shop_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of shops linked by a cross-shop match: matches between them and shared products.

    Shop pairs of a product are listed per cluster; clusters lie inside kept
    blocks, so each holds fewer than 100 offers and at most 4,851 shop pairs.
    """
    o = offers(spark, tables_dir)
    keyed = pin(keyed_offers(o, extra=["shop_id"]))
    m = threshold(offer_candidates(o, keyed=keyed, carry=["shop_id"]), OFFER_THRESHOLD, keep_all=True)
    cross = m.where(F.col("l_shop_id") != F.col("r_shop_id")).select(
        F.least("l_shop_id", "r_shop_id").alias("shop_a"),
        F.greatest("l_shop_id", "r_shop_id").alias("shop_b"))
    links = cross.groupBy("shop_a", "shop_b").agg(F.count("*").alias("matches"))
    clusters = connected_components(keyed.select("id"), m.select("lid", "rid"))
    multi = clusters.where(F.col("size") > 1).join(keyed.select("id", "shop_id"), "id")
    cluster_shops = multi.select("cluster_id", "shop_id").distinct()
    a = cluster_shops.select("cluster_id", F.col("shop_id").alias("shop_a"))
    b = cluster_shops.select(F.col("cluster_id").alias("_c"), F.col("shop_id").alias("shop_b"))
    shared = (a.join(b, (F.col("cluster_id") == F.col("_c")) & (F.col("shop_a") < F.col("shop_b")))
              .groupBy("shop_a", "shop_b").agg(F.count_distinct("cluster_id").alias("shared_products")))
    return (links.join(shared, ["shop_a", "shop_b"], "left")
            .select("shop_a", "shop_b", "matches",
                    F.coalesce("shared_products", F.lit(0)).cast("long").alias("shared_products")))
