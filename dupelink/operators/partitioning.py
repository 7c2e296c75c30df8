"""Spreading rows before CPU-heavy per-row work, where the session asks for it.

A large table gives enough scan tasks by itself.  A small one may lie in a single
Parquet row group, which one task reads, cleans and parses while other cores idle.
For such tables set ``spark.dupelink.inputPartitions`` to the number of cores; the
rows then go through one shuffle first.  By default they stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

INPUT_PARTITIONS = "spark.dupelink.inputPartitions"


def spread_input(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session asks for, or as it was read."""
    wanted = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df
