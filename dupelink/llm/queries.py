"""The operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.llm import (alignment, exact, licenses, mixing, nearest, pieces, repeats, sharding, simhash, toxicity,
                          whitening)
from dupelink.llm.bpe import Tokenizer

SOURCE_WEIGHTS = [5, 2, 1]
TOXIC_FROM = 0.7
SHARDS = 8
TOKEN_LIMIT = 4096
# Vector components become whole numbers: this many steps to one, counted from an offset.
STEPS, OFFSET = 64, 1_000_000


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out():
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = Tokenizer(spark, _tokenizer_file("byte_bpe_50k.json"))
    coded = _table(spark, sf_dir, "documents").select("doc_id", tokenizer.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its exact copies is kept."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return exact.mark_copies(documents).drop("text")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    documents = _table(spark, sf_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    weights = mixing.cycle_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mixture(sized, weights, F.col("size"))
    return mixing.repetitions(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    documents = _table(spark, sf_dir, "documents")
    model = toxicity.learn_toxicity(documents, _table(spark, sf_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score("text").alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"),
                         (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("found.passages").alias("passages"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context limit."""
    count = pieces.token_counter(spark, _tokenizer_file("piece_bpe_32k.model"))
    counted = _table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document in a random order of the corpus."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sharded = sharding.shuffle_into_shards(_table(spark, sf_dir, "documents"), SHARDS, size)
    return sharded.select(
        "doc_id", size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_summary(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    index = nearest.build_index(_table(spark, sf_dir, "embeddings"), "embedding", "vec_id")
    return nearest.search(index, F.col("id") % 100 == 0, 10).toDF("query_id", "rank", "vec_id", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    cleaned = repeats.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = alignment.align_tokens(documents, _tokenizer_file("byte_bpe_50k.json"),
                                   _tokenizer_file("piece_bpe_32k.model")).select("doc_id", "tokens.*")
    return found.select("doc_id", *alignment.NUMBERS, F.when(F.col("n_a") == 0, "").otherwise(
        F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened components of every usable embedding, with how well the whitening fits."""
    usable = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("c")).where(
        F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    vectors = usable.select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = vectors.select("vec_id", model.apply("x").alias("found"))
    return (rows.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
