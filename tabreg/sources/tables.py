"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_RECORDS = "sale_records"
NEW_LISTINGS = "new_listings"
FEED_LINES = "feed_lines"
LISTING_OUTCOMES = "listing_outcomes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan, so callers should
    select only what they use.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALE_RECORDS)


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NEW_LISTINGS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_OUTCOMES)
