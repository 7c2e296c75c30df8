"""Feed jobs: load uploads, quarantine bad records, merge updates into offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupelink.plans.matching import pin
from dupelink.sources.exports import parse_offer_exports
from dupelink.sources.feeds import merge_versions, parse_feed_files, rejects, valid_records
from dupelink.sources.tables import offers, read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed_files(read_table(spark, tables_dir, "feed_files"))


def load_offer_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records as typed offers, one row per (file_id, record_no)."""
    return valid_records(_parsed(spark, tables_dir)).drop("shop_id")


def loaded_and_rejected(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The tables of ``load_offer_feeds`` and ``feed_rejects``, from one reading of the uploads."""
    parsed = pin(_parsed(spark, tables_dir))
    return valid_records(parsed).drop("shop_id"), rejects(parsed)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed records and files with wrong headers, with the first failing reason."""
    return rejects(_parsed(spark, tables_dir))


def merge_feeds_into_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offers table with every valid feed record merged in by id, latest version winning."""
    records = valid_records(_parsed(spark, tables_dir))
    return merge_versions(offers(spark, tables_dir), records)


def read_offer_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of exported CSV files, found by column name, with the values that can't be read."""
    return parse_offer_exports(read_table(spark, tables_dir, "offer_exports"))
