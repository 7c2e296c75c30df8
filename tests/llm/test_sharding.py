import math

from pyspark.sql import functions as F

from dupelink.llm import sharding


def test_shards_are_even_gapless_and_repeatable(documents):
    rows = [(i, "t" * (i % 90), "s") for i in range(1000)] + [(None, None, None)] * 3 + [(7, "t" * 7, "s")]
    df = documents(rows).withColumn("slot", F.lit("clash"))
    sharded = sharding.shuffle_into_shards(df, 8, F.lit(50), bucket_bytes=2500)
    found = [(r["shard"], r["slot"], r["doc_id"]) for r in sharded.collect()]
    assert sorted(str(i) for _, _, i in found) == sorted(str(i) for i, _, _ in rows)
    for shard in range(8):
        slots = sorted(slot for s, slot, _ in found if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    again = sharding.shuffle_into_shards(df.repartition(5), 8, F.lit(50), bucket_bytes=2500)
    assert sorted(map(str, found)) == sorted(str((r["shard"], r["slot"], r["doc_id"])) for r in again.collect())
    order = [i or 0 for _, _, i in sorted(found, key=lambda r: r[:2])]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert abs(rising - len(order) / 2) < 4 * math.sqrt(len(order) / 12)


def test_few_rows_and_writing(documents, tmp_path, spark):
    few = sharding.shuffle_into_shards(documents([(1, "a", "s"), (2, "", "s")]), 8, F.lit(1))
    assert sorted(r["slot"] for r in few.collect()) == [0, 0]
    assert sharding.shuffle_into_shards(documents([(1, "a", "s")]).limit(0), 8, F.lit(1)).count() == 0
    sharding.write_shards(few, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_files_of_a_shard_follow_its_slots(documents, tmp_path, spark):
    rows = [(i, "t" * (i % 90), "s") for i in range(3000)]
    sharded = sharding.shuffle_into_shards(documents(rows), 3, F.lit(50), bucket_bytes=5000)
    sharding.write_shards(sharded, str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [row["slot"] for file in files for row in spark.read.parquet(str(file)).collect()]
        assert len(files) > 5 and slots == list(range(1000))
