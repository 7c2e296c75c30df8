"""Reading the input tables.

Tables are Parquet files named ``<name>.parquet`` under one folder.  Reads
are lazy; the jobs select only the columns they use, so Parquet column
pruning and filter pushdown reach the scan.  Where the session setting
``spark.dupelink.inputFormat`` is ``csv``, tables are CSV files named
``<name>.csv`` instead, with columns in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupelink.sources.csv import read_records

INPUT_FORMAT = "spark.dupelink.inputFormat"
# Column types of the tables that may come as CSV files.
CSV_SCHEMAS = {
    "offers": "id long, name string, price double, brand string, description string, category string, "
              "shop_id long, listed_at timestamp, loaded_at timestamp",
    "titles": "id long, title string",
    "offer_matches": "lid long, rid long",
    "title_matches": "lid long, rid long",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``."""
    if name in CSV_SCHEMAS and spark.conf.get(INPUT_FORMAT, "parquet") == "csv":
        return read_records(spark, f"{tables_dir.rstrip('/')}/{name}.csv", CSV_SCHEMAS[name])
    return spark.read.parquet(table_path(tables_dir, name))


def offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offers")


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles")


def offer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_matches").select("lid", "rid")


def title_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_matches").select("lid", "rid")
