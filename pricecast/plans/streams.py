"""Plans that replay a dataset's batches through the streaming jobs, out of order with restarts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.jobs.publish import publish_final
from pricecast.plans.common import (
    CATCH_UP_RUN_TS,
    SNAPSHOT_RUN_TS,
    build_watchlist_settings,
    create_scratch_warehouse,
)
from pricecast.schemas import BARS
from pricecast.sources.datasets import read_table, read_tables
from pricecast.storage import Warehouse
from pricecast.storage.specs import DELIVERY_ID_COLUMN, FORECASTS, PRICES
from pricecast.streaming import forecasts, monitoring, prices
from pricecast.streaming.replay import replay


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into the price table and return each bar with its source batch ID."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    quote_source = read_table(spark, data_dir, "quote_rows"), "batch_id"
    replay(partial(prices.start_ingest, warehouse), quote_source)
    return warehouse.prices.stored().select(
        *BARS, F.col(DELIVERY_ID_COLUMN).alias("batch_id")
    )


def stream_merge_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream model runs, merge the valid ones and return the forecast table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FORECASTS)
    replay(partial(forecasts.start_merge, warehouse), _read_model_runs(spark, data_dir))
    return warehouse.forecasts.read()


def stream_forecast_refresh(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATCH_UP_RUN_TS
) -> DataFrame:
    """Stream new and corrected bars and return the refreshed forecasts for watchlist symbols."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    settings = build_watchlist_settings(spark, data_dir, run_ts)
    forecasts.rebuild_current_forecasts(warehouse, settings)
    replay(
        partial(forecasts.start_refresh, warehouse, settings),
        _read_staged_loads(spark, data_dir),
    )
    return warehouse.table(forecasts.CURRENT_FORECASTS).read()


def stream_publish_final(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Publish the final table, update it incrementally from streamed bars and return it."""
    warehouse = Warehouse.scratch(spark)
    stored_prices, stored_forecasts, watchlist = read_tables(
        spark, data_dir, "stock_prices", "forecasts", "watchlist"
    )
    publish_final(
        warehouse, stored_prices, stored_forecasts, watchlist, "DRIFT", run_ts
    )
    replay(
        partial(prices.start_publish, warehouse, watchlist),
        _read_staged_loads(spark, data_dir),
    )
    return warehouse.final.read().drop("load_ts")


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and corrections to compute each symbol's latest close and daily return."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(prices.start_latest_bars, warehouse),
        _read_staged_loads(spark, data_dir),
    )
    return prices.latest_bars(warehouse)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged bars and return hourly load, bar and symbol counts."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(monitoring.start_load_monitor, warehouse),
        _read_staged_loads(spark, data_dir),
    )
    return monitoring.hourly_loads(warehouse)


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream model output and actual bars, and return error metrics per model and date."""
    warehouse = Warehouse.scratch(spark)
    sources = _read_model_runs(spark, data_dir), _read_staged_loads(spark, data_dir)
    replay(partial(monitoring.start_scoring, warehouse), *sources)
    return warehouse.table(monitoring.DAILY_SCORES).read()


def _read_staged_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, "staged_bars"), "load_id"


def _read_model_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return read_table(spark, data_dir, "model_output"), "run_id"
