"""Find credentials in texts and remove false alarms with a random forest.

Any long run of key-like characters is a candidate, and so is a value of any length
and any signs that is assigned to a name or stands as the password in a URL: keys and
passwords, but also digests, paths, numbers and words.  A forest trained on labelled
findings tells them apart by length, changes between kinds of characters, the part
that dictionary words cover, path signs and the words around.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_=.\-]{20,}"
# A value ends at a quote, at the next assignment, or with the word; signs that close a word are cut off before.
CLOSING = ",;)]}"
_NEXT = r"""[&;,][\w\-]+["']?[=:]"""
_VALUE = rf"""(?:(?!{_NEXT})[^\s"'`])+?(?=["'`]|$|{_NEXT})"""
# name=value in one word; a value whose name stands in the words before; the password in ://user:password@host.
ASSIGNMENT = rf"""(?:^|(?<![\w/.\-])-{{0,2}}[A-Za-z_][\w.\-]*["'\])]{{0,3}})(?::=|=>|==?|:(?!//))["'`]?{_VALUE}"""
AFTER_SIGN = rf"""^["'`(\[{{]*({_VALUE})"""
LOGIN = r"""://[^\s/:@]*:([^\s/"'`]+)@"""
# Names that speak of credentials.
SECRET_NAME = "pass|pwd|secret|token|key|auth|cred|login"
# Places where one kind of character (small, capital, digit, sign) follows another.
CHANGE = (r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
          r"|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])")
PART = r"[a-z]{3,}"
NEIGHBOUR_SLOTS = 64
# A word is in the dictionary if this part of all texts holds it, and two texts at least.
WORD_SHARE = 1 / 2000
# Labelled findings that the forest is trained on.
SAMPLE_FINDINGS = 50_000
NUMBERS = ["length", "changes", "covered", "path_signs", "digits", "named"]


def _values(word: Column, before: Column) -> Column:
    """``value`` and ``name`` of the candidates in a word; the name is null where it isn't in the word."""
    found = lambda value, name=F.lit(None).cast("string"): F.struct(value.alias("value"), name.alias("name"))
    none = F.array().cast("array<struct<value:string,name:string>>")
    runs = F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0))
    word = F.rtrim(word, F.lit(CLOSING))
    inside = F.transform(F.regexp_extract_all(word, F.lit(ASSIGNMENT), F.lit(0)), lambda x: found(
        F.regexp_extract(x, r"""^[^=:]*(?::=|=>|==?|:)["'`]?(.*)$""", 1),
        F.lower(F.regexp_extract(x, r"^[\w.\-]*", 0))))
    login = F.transform(F.regexp_extract_all(word, F.lit(LOGIN), F.lit(1)), lambda x: found(x, F.lit("login")))
    assigned = F.concat(
        F.when(word.contains("=") | word.contains(":"), F.concat(inside, login)).otherwise(none),
        F.when(before.endswith("=") | before.endswith(":") | before.endswith("=>"),
               F.array(found(F.regexp_extract(word, AFTER_SIGN, 1)))).otherwise(none))
    new = F.filter(assigned, lambda x: (x["value"] != "") & ~F.exists(runs, lambda run: run.contains(x["value"])))
    return F.concat(F.transform(runs, lambda x: found(x)), new)


def find_candidates(df: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``row_id``, ``place`` (word number from 0), ``value`` and ``around``, the words beside it.

    One row per candidate; those in one word share its place.  A name that the value
    is assigned to in the same word counts as a word beside it.  Null texts hold none.
    """
    words = F.split(F.col("text"), r"\s+")
    values = F.transform("words", lambda word, at: F.struct(
        at.alias("place"), _values(word, F.when(at > 0, F.get("words", at - 1))).alias("values")))
    around = lambda at: F.transform(F.filter(F.array(*[F.get("words", at + step) for step in (-2, -1, 1)]),
                                             lambda x: x.isNotNull() & (F.length(x) < 20)), F.lower)
    held = F.transform(F.filter(values, lambda x: F.size(x["values"]) > 0), lambda x: F.struct(
        x["place"].alias("place"), x["values"].alias("values"), around(x["place"]).alias("around")))
    return (df.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
            .where(F.col("text").rlike(f"[=:]|{CANDIDATE}")).select("row_id", words.alias("words"))
            .select("row_id", F.explode(held).alias("found"))
            .select("row_id", "found.place", "found.around", F.explode("found.values").alias("one"))
            .select(F.col("row_id").alias(row_id), "place", "one.value",
                    F.when(F.col("one.name").isNull(), F.col("around"))
                    .otherwise(F.concat("around", F.array("one.name"))).alias("around")))


def _parts(value: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit(PART), F.lit(0))


def learn_dictionary(df: DataFrame, candidates: DataFrame, text: str = "text") -> DataFrame:
    """Of the letter runs in the candidates, those that stand as words in WORD_SHARE of the texts."""
    texts = max(2, WORD_SHARE * df.count())
    parts = candidates.select(F.explode(_parts("value")).alias("word")).distinct()
    words = df.select(F.explode(F.array_distinct(_parts(text))).alias("word"))
    return (words.join(parts, "word", "left_semi").groupBy("word").count()
            .where(F.col("count") >= texts).select("word"))


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at."""
    known = dictionary.select("word", F.length("word").alias("known"))
    covered = (candidates.select("value").distinct()
               .select("value", F.explode(_parts("value")).alias("word")).join(known, "word")
               .groupBy("value").agg(F.sum("known").alias("known")))
    return (candidates.join(covered, "value", "left")
            .withColumn("length", F.length("value"))
            .withColumn("changes", F.regexp_count("value", F.lit(CHANGE)) / F.col("length"))
            .withColumn("covered", F.coalesce(F.col("known") / F.col("length"), F.lit(0.0)))
            .withColumn("path_signs", F.regexp_count("value", F.lit(r"[/.\\]")))
            .withColumn("digits", F.regexp_count("value", F.lit("[0-9]")) / F.col("length"))
            .withColumn("named", F.exists("around", lambda x: x.rlike(SECRET_NAME)).cast("int")).drop("known"))


def train_forest(described: DataFrame, label: str = "label", seed: int = 3) -> PipelineModel | float:
    """Fit the forest on at most SAMPLE_FINDINGS described findings with a 0 or 1 ``label``.

    Without findings of both labels there is nothing to tell apart; the result is then the one
    score that all candidates get: the share of secrets, counting half a finding of each label more.
    """
    counts = described.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if not all(counts):
        return (counts[0] + 0.5) / (sum(counts) + 1)
    sample = (described.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
              .orderBy(F.xxhash64("value", "around"), "value").limit(SAMPLE_FINDINGS))
    return Pipeline(stages=[
        HashingTF(inputCol="around", outputCol="neighbours", numFeatures=NEIGHBOUR_SLOTS, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "neighbours"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(sample)


def score_candidates(described: DataFrame, forest: PipelineModel | float) -> DataFrame:
    """Add ``score``, how likely each candidate is a real secret, from 0 to 1."""
    if isinstance(forest, float):
        return described.withColumn("score", F.lit(forest))
    made = ("neighbours", "features", "rawPrediction", "probability", "prediction")
    return (forest.transform(described)
            .withColumn("score", F.get(vector_to_array("probability"), F.lit(1))).drop(*made))


def scan_secrets(df: DataFrame, labelled: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """All candidates in ``df`` with their scores, after training on ``labelled`` texts.

    ``labelled`` has ``text`` and ``label``: whether its candidates are secrets.  Where these
    are not of both kinds, all candidates get one score.  Only the text and the id of ``df``
    are read, so other columns may have any names.
    """
    # Both are short next to the texts and read several times below.
    found = find_candidates(df, text, row_id).checkpoint()
    examples = find_candidates(labelled, "text", "label").checkpoint()
    dictionary = learn_dictionary(df, found.select("value").union(examples.select("value")), text).checkpoint()
    forest = train_forest(describe(examples, dictionary).checkpoint())
    return score_candidates(describe(found, dictionary), forest).select(row_id, "place", "value", "score")
