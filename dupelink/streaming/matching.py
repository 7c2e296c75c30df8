"""Keeping the offer match table current while offers arrive.

State lives in three Parquet tables written per micro-batch (``write_batch``):

* ``members``: every keyed offer that arrived (id, block key, token set);
* ``blocks``: the block keys each batch touched, and how many offers it added;
* ``pairs``: for each touched block, its full current match list.

A batch touches the blocks of its new offers.  Their sizes are the sums of
what all batches added; only blocks still under the cap are loaded row by row and
re-paired (at most ``cap - 1`` rows each).  A block that reaches the cap
gets an empty match list, which withdraws its pairs; blocks only grow, so
it stays withdrawn.  The current matches are, per block, the list written
by the latest batch that touched it.  A replayed batch reads only members
of earlier batches and overwrites its own output, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dupelink.functions.rules import BLOCK_CAP, OFFER_THRESHOLD
from dupelink.plans.matching import keyed_offers, pin, scored_candidates
from dupelink.streaming.sinks import read_batches, write_batch

MEMBER_SCHEMA = "id long, block_key string, tokens array<string>"
BLOCK_SCHEMA = "block_key string, added long"
PAIR_SCHEMA = "block_key string, lid long, rid long, score double"


def _paths(state_dir: str) -> tuple[str, str, str]:
    root = state_dir.rstrip("/")
    return f"{root}/members", f"{root}/blocks", f"{root}/pairs"


def update_matches(batch: DataFrame, batch_id: int, state_dir: str, cap: int = BLOCK_CAP,
                   threshold: float = OFFER_THRESHOLD) -> None:
    spark = batch.sparkSession
    members_path, blocks_path, pairs_path = _paths(state_dir)
    # A load may come in a few files; cleaning its names takes all cores.  The keys are pinned
    # before they are filtered: the filter would otherwise clean the text once more per feature.
    spread = batch.repartition(spark.sparkContext.defaultParallelism)
    new = pin(keyed_offers(spread)).where(F.col("block_key") != "").select("id", "block_key", "tokens")
    touched = pin(new.groupBy("block_key").agg(F.count("*").alias("added")))
    before = read_batches(spark, blocks_path, BLOCK_SCHEMA, before=batch_id)
    sizes = (before.join(touched.select("block_key"), "block_key", "left_semi").select("block_key", "added")
             .unionByName(touched).groupBy("block_key").agg(F.sum("added").alias("size")))
    open_blocks = pin(sizes.where(F.col("size") < cap).select("block_key"))
    earlier = read_batches(spark, members_path, MEMBER_SCHEMA, before=batch_id).drop("batch_id")
    rows = pin(earlier.unionByName(new).join(open_blocks, "block_key", "left_semi"))
    scored = scored_candidates(rows, "block_key", cap)
    pairs = scored.where(F.col("score") >= F.lit(threshold)).select("block_key", "lid", "rid", "score")
    write_batch(new, members_path, batch_id)
    # Blocks last: a reader takes a block's newest pairs only once they are there.
    write_batch(pairs, pairs_path, batch_id)
    write_batch(touched, blocks_path, batch_id)


def match_stream(offers_stream: DataFrame, state_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the incremental matcher over an offer stream."""
    writer = (offers_stream.writeStream
              .foreachBatch(lambda df, batch_id: update_matches(df, batch_id, state_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """``lid, rid, score``: the match table as of the last completed batch."""
    _, blocks_path, pairs_path = _paths(state_dir)
    latest = (read_batches(spark, blocks_path, BLOCK_SCHEMA).groupBy("block_key")
              .agg(F.max("batch_id").alias("batch_id")))
    pairs = read_batches(spark, pairs_path, PAIR_SCHEMA)
    return pairs.join(latest, ["block_key", "batch_id"]).select("lid", "rid", "score")
