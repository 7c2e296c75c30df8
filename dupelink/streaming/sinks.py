"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

Each micro-batch writes its output into the partition ``batch_id=<id>`` of
a Parquet table with dynamic partition overwrite.  When a batch is replayed
after a failure (Spark re-runs the last uncommitted batch with the same id
and the same input), the replay replaces exactly what the first attempt
wrote, so output is neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: StructType | str,
                 before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (``batch_id`` included), optionally only
    batches before ``before``; an empty table when nothing was written yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType(list(schema.fields) + [StructType.fromDDL("batch_id long").fields[0]])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)
