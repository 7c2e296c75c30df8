"""Labels after deduplication, features that keep labels apart, links of new products, any-column repeats."""

import pytest

from dupelink.operators.partitioning import INPUT_PARTITIONS
from dupelink.plans import feeds
from dupelink.plans.exact import exact_duplicates_by_column, exact_offer_name_duplicates
from dupelink.plans.links import best_links, link_feeds_to_offers
from dupelink.plans.exact import dedupe_offers
from dupelink.plans.matching import keyed_offers
from dupelink.sources.csv import read_records


def test_best_links_equal_a_comparison_of_all_pairs(spark, small):
    keyed = keyed_offers(spark.read.parquet(f"{small}/offers.parquet")).cache()
    new, known = keyed.where("id % 7 = 0"), keyed.where("id % 7 != 0")
    by_key = {}
    for r in known.collect():
        by_key.setdefault(r.block_key, []).append((r.id, set(r.tokens)))
    want = {}
    for r in new.collect():
        words = set(r.tokens)
        scores = [(-len(words & other) / max(len(words), len(other)), i)
                  for i, other in by_key.get(r.block_key, []) if r.block_key and (words or other)]
        scores = [s for s in scores if -s[0] >= 0.7]
        want[r.id] = (min(scores)[1], -min(scores)[0], len(scores)) if scores else (None, None, 0)
    got = {r.id: (r.offer_id, r.score, r.matches) for r in best_links(new, known, 0.7).collect()}
    assert got == want and any(v[2] for v in want.values())


def test_every_new_feed_product_has_one_link_row(spark, small):
    known = spark.read.parquet(f"{small}/offers.parquet").select("id")
    new = feeds.merge_feeds_into_offers(spark, small).join(known, "id", "left_anti")
    assert (sorted(r.id for r in link_feeds_to_offers(spark, small).collect())
            == sorted(r.id for r in new.collect()))


def test_repeats_of_any_column(spark, small):
    found = exact_duplicates_by_column(spark, small).cache()
    names = {(r.lid, r.rid) for r in found.where("column_name = 'name'").collect()}
    assert names == {(r.lid, r.rid) for r in exact_offer_name_duplicates(spark, small).collect()}
    offers = spark.read.parquet(f"{small}/offers.parquet").where("price is not null and not isnan(price)")
    repeats = offers.count() - offers.select("price").distinct().count()
    assert found.where("column_name = 'price'").count() == repeats > 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "offers.csv").write_text('title,extra,id\n"a, ""b""",x,7\nNaN,y,8\n')
    got = read_records(spark, str(tmp_path / "offers.csv"), "id long, title string, price double").collect()
    assert [tuple(r) for r in got] == [(7, 'a, "b"', None), (8, None, None)]


@pytest.mark.parametrize("job", [ feeds.load_offer_feeds])
def test_rows_are_shuffled_only_on_request(spark, small, job):
    def plan():
        return job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan()
    spark.conf.set(INPUT_PARTITIONS, "8")
    try:
        assert plan().count("Exchange") == 1
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
