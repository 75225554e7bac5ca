"""Plans for ingesting raw feed responses into the daily price table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs import ingest
from pricecast.operators import cleaning, wide
from pricecast.operators.watchlists import build_fetch_requests
from pricecast.plans.common import (
    CATCH_UP_RUN_TS,
    SNAPSHOT_RUN_TS,
    build_watchlist_settings,
    create_scratch_warehouse,
)
from pricecast.schemas import BARS
from pricecast.session import new_scratch_path
from pricecast.sources.datasets import read_table, table_path
from pricecast.sources.quote_files import write_landing_files, read_quote_files
from pricecast.storage.specs import PRICES


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert every fetch run's download, then return the price table."""
    return _ingest_and_read_prices(spark, data_dir, replace=False)


def ingest_prices_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the price table with the latest day's runs (a rolling window) and return it."""
    return _ingest_and_read_prices(spark, data_dir, replace=True)


def ingest_wide_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot, clean and upsert the wide-format downloads, then return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    ingest.ingest_frames(warehouse, read_table(spark, data_dir, "quote_frames"))
    return warehouse.prices.read()


def ingest_wide_table(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATCH_UP_RUN_TS
) -> DataFrame:
    """Load the watchlist symbols from a wide table in one run, then return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    nested = read_table(spark, data_dir, "quotes_nested")
    downloads = nested.withColumnRenamed("download_id", "batch_id")
    ingest.ingest_wide_table(
        warehouse, downloads, build_watchlist_settings(spark, data_dir, run_ts)
    )
    return warehouse.prices.read()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert long-format quotes to typed bars, deduplicated by download, symbol and date."""
    return cleaning.clean_bars(read_table(spark, data_dir, "quote_rows"))


def clean_nested_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot per-symbol struct columns into cleaned bars, one per download, symbol and date."""
    nested = read_table(spark, data_dir, "quotes_nested")
    quotes = wide.wide_to_long(
        nested,
        wide.get_nested_symbols(nested),
        keep=["download_id", "row_ord", "quote_date"],
    )
    bars = cleaning.clean_bars(quotes.withColumnRenamed("download_id", "batch_id"))
    return bars.withColumnRenamed("batch_id", "download_id")


def watchlist_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols and date range that each fetch run requests from the feed."""
    requests = build_fetch_requests(read_table(spark, data_dir, "fetch_runs"))
    return requests.select("batch_id", "symbol", "mentions", "start_date", "end_date")


def resolve_frame_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each symbol's measures to their source columns, to detect schema drift in the feed."""
    return wide.build_frame_column_report(read_table(spark, data_dir, "quote_frames"))


def scan_csv_quotes(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Read recent watchlist quotes from the CSV landing files, quarantining malformed lines."""
    return _scan_files(spark, data_dir, "csv", run_ts)


def scan_json_quotes(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Read recent watchlist quotes from the JSON landing files, quarantining malformed lines."""
    return _scan_files(spark, data_dir, "jsonl", run_ts)


def _ingest_and_read_prices(
    spark: SparkSession, data_dir: str, replace: bool
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    downloads_path = table_path(data_dir, "quote_rows")
    runs_path = table_path(data_dir, "fetch_runs")
    ingest.ingest_downloads(warehouse, downloads_path, runs_path, replace=replace)
    return warehouse.prices.read()


def _scan_files(
    spark: SparkSession, data_dir: str, file_type: str, run_ts: datetime
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "quote-files")
    write_landing_files(
        read_table(spark, data_dir, "landed_lines"), f"{scratch_dir}/landed", file_type
    )
    raw_quotes = read_quote_files(
        spark, f"{scratch_dir}/landed", file_type, f"{scratch_dir}/quarantine"
    )
    quotes = cleaning.get_watched_quotes(
        raw_quotes, build_watchlist_settings(spark, data_dir, run_ts)
    )
    return quotes.select("file_name", *BARS)
