"""Shared plan helpers, including default run timestamps and scratch warehouse setup."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pricecast.forecasting import price_panel
from pricecast.settings import RunSettings
from pricecast.sources.datasets import read_table
from pricecast.storage import TableSpec, Warehouse

# Default run timestamps: the morning of the table snapshot and the morning after the last batch.
SNAPSHOT_RUN_TS = datetime(2025, 10, 1, 6)
CATCH_UP_RUN_TS = datetime(2025, 10, 9, 6)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from the dataset."""
    warehouse = Warehouse.scratch(spark)
    for spec in specs:
        warehouse.table(spec).append(read_table(spark, data_dir, spec.name))
    return warehouse


def build_watchlist_settings(
    spark: SparkSession, data_dir: str, run_ts: datetime, method: str = "drift"
) -> RunSettings:
    """Build default run settings for all symbols on the dataset's watchlists."""
    return RunSettings(read_table(spark, data_dir, "watchlist"), run_ts, method=method)


def window_start(run_ts: datetime) -> date:
    """Return the start date of a run's default lookback window."""
    return RunSettings(run_ts=run_ts).window_start


def read_recent_panel(
    spark: SparkSession, data_dir: str, run_ts: datetime, target: str = "close"
) -> DataFrame:
    """Read each stored symbol's time series from the start of the run's default lookback window."""
    return price_panel(
        read_table(spark, data_dir, "stock_prices"), window_start(run_ts), target
    )
