"""Connected components and global numbering against plain Python."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from dupelink.operators.components import connected_components
from dupelink.operators.numbering import global_row_number
from dupelink.plans import clusters


def _components(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "id long")
    e = spark.createDataFrame(edges, "lid long, rid long")
    return {r.id: (r.cluster_id, r.size) for r in connected_components(n, e).collect()}


def test_path_star_and_isolated(spark):
    nodes = list(range(1, 13))
    edges = [(9, 8), (8, 7), (7, 6), (6, 5), (1, 3), (3, 1), (11, 10), (2, 11), (4, 4)]
    assert _components(spark, nodes, edges) == brute.components(nodes, edges)


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(1, 400), 60)
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(rng.randint(0, 80))]
    assert _components(spark, nodes, edges) == brute.components(nodes, edges)


def test_offer_clusters_match_union_find(spark, small):
    from dupelink.plans.offers import match_offers
    ids = [r.id for r in spark.read.parquet(f"{small}/offers.parquet").select("id").collect()]
    edges = [(r.lid, r.rid) for r in match_offers(spark, small).collect()]
    got = {r.id: (r.cluster_id, r.size) for r in clusters.offer_clusters(spark, small).collect()}
    assert got == brute.components(ids, edges)


def test_resolved_offers_cover_every_offer(spark, small):
    resolved = clusters.resolved_offers(spark, small)
    total = spark.read.parquet(f"{small}/offers.parquet").count()
    assert resolved.agg(F.sum("members")).first()[0] == total


def test_global_row_number_across_partitions(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([0.5, 0.7, 1.0]), rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double, grp long").repartition(7)
    order = [F.col("score").desc(), F.col("grp").desc(), F.col("id").desc()]
    got = {r.id: r.rank for r in global_row_number(df, order, "rank", num_partitions=5).collect()}
    want = sorted(rows, key=lambda r: (-r[1], -r[2], -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}
