"""Data quality reports for the quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.jobs import ingest
from pricecast.operators import feed_quality, refetching
from pricecast.sources.datasets import read_table, read_tables
from pricecast.storage import Warehouse
from pricecast.storage.specs import REJECTED_QUOTES


def quarantine_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return quotes rejected during cleaning, so none are silently dropped."""
    warehouse = Warehouse.scratch(spark)
    ingest.quarantine_quotes(warehouse, read_table(spark, data_dir, "quote_rows"))
    rejected_quotes = warehouse.table(REJECTED_QUOTES).read()
    return rejected_quotes.select(
        "batch_id",
        "row_ord",
        "reason",
        F.col("symbol").alias("raw_symbol"),
        F.col("quote_date").alias("raw_date"),
        F.col("close").alias("raw_close"),
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and negative values per measure and run date."""
    return feed_quality.profile_fields(
        *read_tables(spark, data_dir, "quote_rows", "fetch_runs")
    )


def missing_requested_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's requested symbols with no valid bars, for refetching or correction."""
    return feed_quality.missing_symbols(
        *read_tables(spark, data_dir, "quote_rows", "fetch_runs")
    )


def ingest_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows fetched, loaded and inserted per run, with the resulting table row count."""
    tables = read_tables(spark, data_dir, "quote_rows", "fetch_runs", "stock_prices")
    return feed_quality.load_summary(*tables)


def feed_correction_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed corrections by bar age to help size the fetch lookback window."""
    return refetching.summarize_corrections_by_age(
        *read_tables(spark, data_dir, "quote_rows", "fetch_runs")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and bars per day and overall to show how much is refetched."""
    return feed_quality.estimate_feed_cardinality(
        *read_tables(spark, data_dir, "quote_rows", "fetch_runs")
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with at least 1% of feed rows, whose downloads are worth sharing across runs."""
    return feed_quality.find_frequent_symbols(read_table(spark, data_dir, "quote_rows"))
