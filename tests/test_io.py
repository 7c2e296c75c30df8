"""CSV records in, result tables out, and the job runner."""

import csv
import os
import random
from dupelink.sources.csv import read_records, split_records, write_table

SCHEMA = "id bigint, name string, price double, brand string, description string, category string"


def test_csv_round_trip_keeps_quotes_newlines_and_missing(spark, tmp_path):
    # Made-up records: commas, quotes, a line break, missing values and a marker.
    rows = [(1, 'Disk, "fast"', 9.5, None, "two\nlines", "NA"),
            (2, "plain", None, "Sony", "", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "records")
    write_table(df, path, "csv")
    back = {r.id: tuple(r) for r in read_records(spark, path, SCHEMA).collect()}
    assert back[1] == (1, 'Disk, "fast"', 9.5, None, "two\nlines", None)
    assert back[2] == (2, "plain", None, "Sony", None, None)


def test_one_file_is_read_by_many_tasks_and_equals_the_csv_module(spark, tmp_path):
    # Made-up records; blocks of about a kilobyte put block borders inside many quoted line breaks.
    rnd = random.Random(4)
    parts = ["a", "word", ",", '"', "\n", "\r\n", "\n\n", " ", "é", '""', "x" * 40]
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        rows = [[str(number * 10_000 + i), "".join(rnd.choices(parts, k=rnd.randint(0, 8))), "".join(rnd.choices(parts, k=2))]
                for i in range(2000)]
        with open(tmp_path / f"{number}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=end, quoting=csv.QUOTE_ALL if number == 2 else csv.QUOTE_MINIMAL).writerows(
                [["id", "first", "second"], *rows])
    want = []
    for number in range(3):
        with open(tmp_path / f"{number}.csv", newline="", encoding="utf-8") as file:
            want += [(int(r["id"]), r["first"] or None, r["second"] or None) for r in csv.DictReader(file)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 100
        got = read_records(spark, str(tmp_path), "id long, first string, second string").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_unclosed_quote_empty_file_and_quoted_header(spark, tmp_path):
    # Made-up files: a header with a quoted line break, an open quote at the end, and no record at all.
    (tmp_path / "a.csv").write_text('id,"no\nte"\n1,x\n\n2,"open\n3,y\n')
    (tmp_path / "b.csv").write_text('id,"no\nte"')
    (tmp_path / "c.csv").write_text("")
    assert sorted(r.record for r in split_records(spark, str(tmp_path)).collect()) == ["1,x", '2,"open\n3,y']
