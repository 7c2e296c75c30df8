"""Completed offers, product ids over time and suggested alias rules, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from dupelink.plans import clusters, gaps, offers
from dupelink.sources.feeds import MISSING_MARKERS

LATER = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_missing_fields_come_from_the_best_match(spark, tables):
    rows = {r.id: r for r in spark.read.parquet(f"{tables}/offers.parquet").collect()}
    near = defaultdict(list)
    for m in offers.match_offers(spark, tables).collect():
        if rows[m.lid].name is not None and rows[m.rid].name is not None:
            near[m.lid].append((-m.score, m.rid))
            near[m.rid].append((-m.score, m.lid))
    lacks = lambda i, field: rows[i][field] is None or rows[i][field] in MISSING_MARKERS
    got = gaps.fill_missing_fields(spark, tables).collect()
    assert len(got) == len(rows) and any(r.description_from for r in got)
    for r in got:
        want = rows[r.id].asDict()
        for field in gaps.FILLED:
            givers = [i for _, i in sorted(near[r.id]) if not lacks(i, field)] if lacks(r.id, field) else []
            want[f"{field}_from"] = givers[0] if givers else None
            if givers:
                want[field] = rows[givers[0]][field]
        assert repr(r.asDict()) == repr(want)


def test_product_ids_lead_to_the_current_product(spark, tables, tmp_path):
    table = spark.read.parquet(f"{tables}/offers.parquet")
    cutoff = offers.NEW_OFFER_CUTOFF
    table.where(table.loaded_at < cutoff).write.parquet(f"{tmp_path}/offers.parquet")
    old = {r.id: r.cluster_id for r in clusters.offer_clusters(spark, str(tmp_path)).collect()}
    now = {r.id: r.cluster_id for r in clusters.offer_clusters(spark, tables).collect()}
    went = defaultdict(Counter)
    for i, product in old.items():
        went[product][now[i]] += 1
    best = {p: min(c.items(), key=lambda x: (-x[1], x[0])) for p, c in went.items()}
    merged = Counter(product for product, _ in best.values())
    want = {(p, new, went[p].total(), went[p].total() - n, merged[new]) for p, (new, n) in best.items()}
    got = [tuple(r) for r in clusters.redirect_product_ids(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want
    unchanged = clusters.redirect_product_ids(spark, tables, cutoff=LATER)
    assert unchanged.where("product_id != old_id or moved != 0 or merged != 1").isEmpty()
