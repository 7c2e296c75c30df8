import random
import time

from dupelink.llm import secrets


def made_up_text(rnd, secret):
    """Invented text with an invented credential, or with the same kind of value as a commit id."""
    value = "".join(rnd.choices("0123456789abcdef", k=40))
    words = rnd.choices(["some", "plain", "words", "here"], k=12)
    words.insert(rnd.randrange(12), f'api_key = "{value}"' if secret else rnd.choice(
        [f"commit {value}", "src/some/plain/words/here.txt", "someplainwordsheresomeplain"]))
    return " ".join(words)


def test_held_out_findings_are_told_apart(spark):
    rnd = random.Random(8)
    rows = [(i, made_up_text(rnd, i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = secrets.scan_secrets(df.where("doc_id >= 300"), df.where("doc_id < 300")).collect()
    assert len(found) == 300
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in found)
    assert right >= 0.97 * len(found)


def test_candidates_keep_their_places(spark):
    df = spark.createDataFrame(
        [(1, "a b key=" + "A1" * 12 + " c"), (2, None), (3, ""), (4, "x" * 19), (5, "y" * 50_000), (5, "y" * 50_000)],
        "doc_id long, text string")
    rows = sorted(secrets.find_candidates(df).collect())
    assert [(r["doc_id"], r["place"]) for r in rows] == [(1, 2), (5, 0), (5, 0)]
    assert rows[0]["value"] == "key=" + "A1" * 12 and rows[0]["around"] == ["a", "b", "c"]
    assert secrets.find_candidates(df.limit(0)).collect() == []


def test_all_candidates_of_one_word_are_found(spark):
    # Invented values, as in JSON written without spaces.
    df = spark.createDataFrame([(1, '{"a":"' + "A1" * 12 + '","b":"' + "b2" * 12 + '"} end')], "doc_id long, text string")
    rows = secrets.find_candidates(df).collect()
    assert sorted((r["place"], r["value"]) for r in rows) == [(0, "A1" * 12), (0, "b2" * 12)]


def test_short_and_signed_values_are_found_where_assigned(spark):
    # All credentials here are made up for the test.
    texts = {
        'password = "hunter2!" end': ["hunter2!"],
        "db_pw: s3cr@t$x, next": ["s3cr@t$x"],
        "--password=pa$$w0rd": ["pa$$w0rd"],
        '{"user":"ann","pin":"12;4"}': ["12;4", "ann"],
        "x?user=ann&pw=q!7&z=1": ["1", "ann", "q!7"],
        "see postgres://app:p@ss!@db.example/main now": ["p@ss!"],
        "see https://example.org/a now": [],
        'key = "abcdefghij0123456789!@$xyz"': ["abcdefghij0123456789", "abcdefghij0123456789!@$xyz"],
        "plain words only": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {text: [] for text in texts}
    for row in secrets.find_candidates(df).collect():
        found[list(texts)[row["doc_id"]]].append(row["value"])
    assert {text: sorted(values) for text, values in found.items()} == texts


def test_labels_of_one_kind_or_none_give_one_score(spark):
    rows = [(i, f"some words key = \"{'ab12' * 6}\"", i % 2) for i in range(4)]  # made up for the test
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = lambda labelled: {r["score"] for r in secrets.scan_secrets(df, labelled).collect()}
    assert scores(df.limit(0)) == {0.5}
    assert scores(df.where("label = 1")) == {2.5 / 3}
    assert secrets.scan_secrets(df.limit(0), df.limit(0)).collect() == []


def test_long_runs_of_signs_take_linear_time(spark):
    texts = ["a=" + "," * 200_000 + "x", "a=" + "&b" * 100_000, "a:" + ";)" * 100_000]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    start = time.monotonic()
    secrets.find_candidates(df).collect()
    assert time.monotonic() - start < 20
