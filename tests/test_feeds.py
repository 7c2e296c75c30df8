"""Feed parsing, quarantine and merging."""

import datetime as dt

from pyspark.sql import functions as F

import brute
from dupelink.plans import feeds as feed_jobs
from dupelink.sources.feeds import merge_versions, parse_feed_files, rejects, valid_records

H = "id,name,price,brand,description,category"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up uploads covering the awkward cases: BOM, CRLF, quoted commas and
# line breaks, doubled quotes, missing markers, bad ids and prices, wrong
# field counts, a blank line, a wrong header and a file cut off in a quote.
BODIES = {
    1: "\ufeff" + H + "\r\n1,\"Disk, 8GB\",9.5,NA,\"says \"\"hi\"\"\nand more\",\r\n\r\n2,x,,-,n/a,c\r\n",
    2: H + "\nabc,y,1,b,d,c\n3,z,12,99,b,d,c\n4,w,EUR 5,b,d,c\n5,v,5.,b,d,c\n-6,u,-1.25,None,,null",
    3: "id;name;price;brand;description;category\n7,a,1,b,c,d\n",
    4: H + "\n8,ok,1,b,d,c\n9,\"cut off here",
    5: H,
    6: H + "\n99999999999999999999,big,1,b,d,c\n10,\"a\"b,1,b,d,c\n",
}


def _files(spark):
    rows = [(fid, 100 + fid, T0 + dt.timedelta(hours=fid), f"f{fid}.csv", body)
            for fid, body in BODIES.items()]
    return spark.createDataFrame(
        rows, "file_id long, shop_id long, received_at timestamp, file_name string, body string")


def _expected():
    valid, rejected = {}, {}
    for fid, body in BODIES.items():
        ok, header, recs = brute.parse_feed(body)
        if not ok:
            rejected[(fid, 0)] = ("bad_header", header)
        for no, raw, reason, vals in recs:
            if reason:
                rejected[(fid, no)] = (reason, raw)
            else:
                price = None if vals[2] is None else float(vals[2])
                valid[(fid, no)] = (int(vals[0]), vals[1], price, vals[3], vals[4], vals[5])
    return valid, rejected


def test_made_up_uploads(spark):
    parsed = parse_feed_files(_files(spark))
    valid = {(r.file_id, r.record_no): (r.id, r.name, r.price, r.brand, r.description, r.category)
             for r in valid_records(parsed).collect()}
    rejected = {(r.file_id, r.record_no): (r.reason, r.raw) for r in rejects(parsed).collect()}
    want_valid, want_rejected = _expected()
    assert valid == want_valid
    assert rejected == want_rejected
    assert valid[(1, 1)] == (1, "Disk, 8GB", 9.5, None, 'says "hi"\nand more', None)
    assert valid[(1, 2)] == (2, "x", None, "-", None, "c")
    assert rejected[(3, 0)][0] == "bad_header"
    assert rejected[(4, 2)] == ("unterminated", '9,"cut off here')


def test_tables_agree_with_state_machine(spark, medium):
    files = spark.read.parquet(f"{medium}/feed_files.parquet").collect()
    want_valid, want_rejected = 0, 0
    for f in files:
        ok, _, recs = brute.parse_feed(f.body)
        want_rejected += (not ok) + sum(1 for r in recs if r[2])
        want_valid += sum(1 for r in recs if not r[2])
    assert feed_jobs.load_offer_feeds(spark, medium).count() == want_valid
    assert feed_jobs.feed_rejects(spark, medium).count() == want_rejected


def test_merge_takes_latest_and_is_idempotent(spark):
    offers = spark.createDataFrame(
        [(1, "old", 1.0, "b", None, None, 7, T0), (2, "keep", 2.0, None, None, None, 7, T0)],
        "id long, name string, price double, brand string, description string, category string, "
        "shop_id long, loaded_at timestamp")
    records = spark.createDataFrame(
        [(10, 1, 1, "new", None, None, None, None, T0, 100),
         (11, 1, 1, "newer", 3.0, None, None, None, T0, 101),
         (12, 1, 3, "fresh", 4.0, None, None, None, T0 + dt.timedelta(days=1), 102)],
        "file_id long, record_no long, id long, name string, price double, brand string, "
        "description string, category string, received_at timestamp, shop_id long")
    merged = {r.id: r for r in merge_versions(offers, records).collect()}
    assert merged[1].name == "newer" and merged[1].source == "feed" and merged[1].shop_id == 101
    assert merged[1].brand is None
    assert merged[2].source == "offers" and merged[3].name == "fresh"
    again = {r.id: tuple(r) for r in merge_versions(offers, records.unionByName(records)).collect()}
    assert again == {k: tuple(v) for k, v in merged.items()}


def test_merge_ids_unique(spark, small):
    merged = feed_jobs.merge_feeds_into_offers(spark, small)
    assert merged.count() == merged.select("id").distinct().count()
    assert merged.where(F.col("source") == "feed").count() > 0


def test_id_or_price_with_a_final_line_break_is_rejected(spark):
    from dupelink.sources import feeds

    df = spark.createDataFrame([("12\n", "1.5\n"), ("12", "1.5")], "id string, price string")
    rows = df.select(df.id.rlike(feeds._INTEGER), df.price.rlike(feeds._DECIMAL)).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True)]
