"""Turn raw documents into a tokenised training mix.

Toxic documents go first, then exact copies and near copies; what is left is
mixed to source weights and encoded.  Each stage takes the documents that the one
before it kept and returns the same columns, except the last, which returns token
ids and a digest of the text decoded from them.  Stages are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupelink.llm import exact, mixing, simhash, toxicity
from dupelink.llm.bpe import Tokenizer
from dupelink.llm.queries import SOURCE_WEIGHTS, TOXIC_FROM, held_out
from dupelink.session import scratch_dir

TOKENIZER = "byte_bpe_50k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity limit, learnt from labels that aren't held out for testing."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), model.score("text").alias("found"))
    return scored.where(F.col("found.score") < TOXIC_FROM).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, three bits."""
    return simhash.drop_near_duplicates(docs, width=3, reach=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that sources come near their target sizes."""
    weights = mixing.cycle_weights(docs, SOURCE_WEIGHTS)
    plan = mixing.plan_mixture(docs, weights, mixing.word_count("text"))
    return mixing.take(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the digest of the text that they decode to."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    coded = docs.select("doc_id", "source", tokenizer.round_trip("text").alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids",
                        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
