"""Plans for publishing prices and forecasts, including end-to-end workflows."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs import publish, workflows
from pricecast.operators import publishing
from pricecast.operators.comovement import compute_watchlist_correlation
from pricecast.operators.constraints import ConstraintError
from pricecast.plans.common import (
    CATCH_UP_RUN_TS,
    SNAPSHOT_RUN_TS,
    build_watchlist_settings,
    window_start,
    create_scratch_warehouse,
)
from pricecast.sources.datasets import read_table, read_tables, table_path
from pricecast.storage import Warehouse
from pricecast.storage.specs import FINAL_PER_WATCHLIST, FORECASTS, PRICES

logger = logging.getLogger(__name__)


def prices_with_forecast(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Generate, merge and publish forecasts for watchlist symbols, and return the final table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FORECASTS)
    prices = read_table(spark, data_dir, "stock_prices")
    workflows.forecast_and_publish(
        warehouse, build_watchlist_settings(spark, data_dir, run_ts), prices
    )
    return warehouse.final.read()


def preview_final(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Dry-run the forecast and publish stages and return the rows they would publish."""
    prices, forecasts = read_tables(spark, data_dir, "stock_prices", "forecasts")
    return workflows.preview_final(
        prices, forecasts, build_watchlist_settings(spark, data_dir, run_ts)
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATCH_UP_RUN_TS
) -> DataFrame:
    """Run the daily pipeline (setup, ingest, forecast, publish) and return the final table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES, FORECASTS)
    quotes_path = table_path(data_dir, "quote_rows")
    runs_path = table_path(data_dir, "fetch_runs")
    workflows.run_day(
        warehouse,
        build_watchlist_settings(spark, data_dir, run_ts),
        quotes_path,
        runs_path,
    )
    return warehouse.final.read()


def publish_final(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Rebuild the final table from stored closes and drift forecasts for watchlist symbols."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_final(warehouse, *_read_inputs(spark, data_dir), "DRIFT", run_ts)
    return warehouse.final.read()


def validated_publish(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Publish the learned model, attempt all models an hour later, and return the final table.

    If two models forecast the same symbol and date, the second publish fails validation and
    leaves the table unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = _read_inputs(spark, data_dir)
    publish.publish_final(warehouse, *inputs, "LEARNED", run_ts)
    try:
        publish.publish_final(warehouse, *inputs, None, run_ts + timedelta(hours=1))
    except ConstraintError as error:
        logger.warning("%s; the earlier contents stay", error)
    return warehouse.final.read()


def publish_per_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish closes and drift forecasts per watchlist and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_per_watchlist(warehouse, *_read_inputs(spark, data_dir), "DRIFT")
    return warehouse.table(FINAL_PER_WATCHLIST).read()


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data per watchlist symbol and date: the actual close, else the latest forecast."""
    return publishing.build_price_timeline(*_read_inputs(spark, data_dir))


def watchlist_coverage(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Flag symbols with missing or stale bars, missing forecasts, or no watchlist membership."""
    return publishing.coverage(*_read_inputs(spark, data_dir), run_ts.date())


def top_expected_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's top three symbols by absolute expected return (drift model)."""
    return publishing.get_top_expected_movers(*_read_inputs(spark, data_dir), "DRIFT")


def watchlist_comovement(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Correlate each symbol's daily returns with the mean of the other symbols, per watchlist."""
    prices, watchlist = read_tables(spark, data_dir, "stock_prices", "watchlist")
    return compute_watchlist_correlation(prices, watchlist, window_start(run_ts))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stock_prices", "forecasts", "watchlist")
