"""Streaming jobs over made-up loads, with a stop and restart halfway."""

import datetime as dt

from pyspark.sql import functions as F

from dupelink.plans.exact import dedupe_offers_df, exact_record_pairs
from dupelink.plans.matching import match_offers_df
from dupelink.streaming import counts, exact, feeds, matching
from test_feeds import BODIES, T0, _expected

SCHEMA = exact.OFFER_SCHEMA


def _loads():
    """Four made-up loads: copies inside one load, across loads, a late row and a NULL listing."""
    rows = []
    names = ["SanDisk Ultra 16GB black", "Kingston A400 8GB", "SanDisk Ultra 16GB black fast",
             "plain cable", None, "Lexar 64GB red"]
    nid = 100
    for load in range(4):
        loaded = T0 + dt.timedelta(hours=6 * load)
        for k, name in enumerate(names):
            for copy in range(1 + (k + load) % 3):
                nid += 7 if (nid % 2) else 3
                listed = loaded - dt.timedelta(days=15 if (k == 1 and load == 3) else 0, minutes=5)
                rows.append((nid, name, 9.99 if k % 2 else None, "SanDisk" if k == 0 else None,
                             "d" if copy < 2 else None, None, 1 + k % 3,
                             None if (k == 5 and load == 2) else listed, loaded))
    return rows


def _write_loads(spark, rows, folder, loads):
    for load in loads:
        stamp = T0 + dt.timedelta(hours=6 * load)
        part = [r for r in rows if r[8] == stamp]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/load={load}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_exact_streams_survive_restart(spark, tmp_path):
    rows = _loads()
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    kept_sink, kept_ck = str(tmp_path / "kept"), str(tmp_path / "kept_ck")
    for loads in ([0, 1], [2, 3]):
        _write_loads(spark, rows, land, loads)
        exact.start_to_parquet(exact.first_occurrence_pairs_stream(_stream(spark, land)), sink, ck) \
            .awaitTermination()
        exact.start_to_parquet(exact.first_rows_stream(_stream(spark, land)), kept_sink, kept_ck) \
            .awaitTermination()
    batch = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    want = sorted((r.lid, r.rid) for r in exact_record_pairs(batch).collect())
    assert got == want and len(got) > 0
    kept = sorted(r.id for r in spark.read.parquet(kept_sink).collect())
    assert kept == sorted(r.id for r in dedupe_offers_df(batch).collect())


def test_batch_that_runs_again_adds_no_rows(spark, tmp_path):
    rows = [r for r in _loads() if r[8] == T0]
    batch = spark.createDataFrame(rows, SCHEMA)
    for make, want in ((exact.first_occurrence_pairs_stream, exact_record_pairs(batch)),
                       (exact.first_rows_stream, dedupe_offers_df(batch))):
        stream, out = make(batch), str(tmp_path / make.__name__)
        for _ in range(2):
            exact.write_once(stream, stream.rows, 0, f"{out}/sink", f"{out}/keys")
        got = [r[stream.row_id] for r in spark.read.parquet(f"{out}/sink").collect()]
        assert sorted(got) == sorted(r[stream.row_id] for r in want.collect()) and got


def test_matching_stream_equals_batch_matching(spark, tmp_path):
    rows = _loads()
    land, state, ck = str(tmp_path / "land"), str(tmp_path / "state"), str(tmp_path / "ck")
    for loads in ([0, 1], [2, 3]):
        _write_loads(spark, rows, land, loads)
        matching.match_stream(_stream(spark, land), state, ck).awaitTermination()
    got = {(r.lid, r.rid): r.score for r in matching.current_matches(spark, state).collect()}
    want = {(r.lid, r.rid): r.score for r in match_offers_df(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want and len(got) > 0


def test_matching_stream_withdraws_pairs_of_blocks_reaching_the_cap(spark, tmp_path):
    # Made-up loads: one block grows from 60 to 120 offers.
    def load(k, start, n):
        stamp = T0 + dt.timedelta(hours=k)
        return [(i, "Kingston A400 8GB", None, None, None, None, 1, stamp, stamp) for i in range(start, start + n)]
    land, state, ck = str(tmp_path / "land"), str(tmp_path / "state"), str(tmp_path / "ck")
    spark.createDataFrame(load(0, 0, 60), SCHEMA).coalesce(1).write.parquet(f"{land}/load=0")
    matching.match_stream(_stream(spark, land), state, ck).awaitTermination()
    assert matching.current_matches(spark, state).count() == 60 * 59 // 2
    spark.createDataFrame(load(1, 60, 60), SCHEMA).coalesce(1).write.parquet(f"{land}/load=1")
    matching.match_stream(_stream(spark, land), state, ck).awaitTermination()
    assert matching.current_matches(spark, state).count() == 0


def test_hourly_counts_stream(spark, tmp_path):
    rows = _loads()
    land, path, ck = str(tmp_path / "land"), str(tmp_path / "counts"), str(tmp_path / "ck")
    for loads in ([0, 1], [2, 3]):
        _write_loads(spark, rows, land, loads)
        counts.hourly_counts_stream(_stream(spark, land), path, ck).awaitTermination()
    got = {r.window_start: (r.offers, r.distinct_records, r.late) for r in counts.hourly_counts(spark, path).collect()}
    from dupelink.functions.fingerprints import record_text
    batch = spark.createDataFrame(rows, SCHEMA).where(F.col("listed_at").isNotNull())
    want = {r.w: (r.o, r.d, r.l) for r in batch.groupBy(F.date_trunc("hour", "listed_at").alias("w")).agg(
        F.count("*").alias("o"), F.count_distinct(record_text()).alias("d"),
        F.count_if(F.col("loaded_at") > F.col("listed_at") + F.expr("INTERVAL 1 DAY")).alias("l")).collect()}
    assert got == want
    assert sum(v[2] for v in got.values()) == 2  # two copies of the one late offer


def test_hourly_counts_include_rows_sixty_days_late(spark, tmp_path):
    land, path, ck = str(tmp_path / "land"), str(tmp_path / "counts"), str(tmp_path / "ck")
    for load, listed in enumerate([T0, T0 - dt.timedelta(days=60)]):
        loaded = T0 + dt.timedelta(hours=load)
        row = (load, "cable", 1.0, None, None, None, 1, listed, loaded)
        spark.createDataFrame([row], SCHEMA).write.parquet(f"{land}/load={load}")
        counts.hourly_counts_stream(_stream(spark, land), path, ck).awaitTermination()
    got = sorted((r.offers, r.distinct_records, r.late) for r in counts.hourly_counts(spark, path).collect())
    assert got == [(1, 1, 0), (1, 1, 1)]


def test_feed_streams(spark, tmp_path):
    files = [(fid, 100 + fid, T0 + dt.timedelta(hours=fid), f"f{fid}.csv", body) for fid, body in BODIES.items()]
    land = str(tmp_path / "land")
    valid, rejected, ck = str(tmp_path / "valid"), str(tmp_path / "rej"), str(tmp_path / "ck")
    log, ck2 = str(tmp_path / "log"), str(tmp_path / "ck2")
    for half in (files[:3], files[3:]):
        part = spark.createDataFrame(half, feeds.FEED_SCHEMA)
        part.coalesce(1).write.parquet(f"{land}/part={half[0][0]}")
        stream = spark.readStream.schema(feeds.FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{land}/*")
        feeds.ingest_feed_stream(stream, valid, rejected, ck).awaitTermination()
        feeds.merge_feed_stream(stream, log, ck2).awaitTermination()
    want_valid, want_rejected = _expected()
    got_valid = {(r.file_id, r.record_no): (r.id, r.name, r.price, r.brand, r.description, r.category)
                 for r in feeds.read_valid(spark, valid).collect()}
    got_rejected = {(r.file_id, r.record_no): (r.reason, r.raw) for r in feeds.read_rejects(spark, rejected).collect()}
    assert got_valid == want_valid and got_rejected == want_rejected
    base = spark.createDataFrame([(1, "base", 1.0, None, None, None, 5, T0)],
                                 "id long, name string, price double, brand string, description string, "
                                 "category string, shop_id long, loaded_at timestamp")
    merged = {r.id: r for r in feeds.merged_offers(spark, base, log).collect()}
    assert merged[1].name == "Disk, 8GB" and merged[1].source == "feed"
    assert len(merged) == len({v[0] for v in want_valid.values()} | {1})
