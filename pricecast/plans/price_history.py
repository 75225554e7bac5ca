"""Plans for auditing and analyzing the stored price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import price_history, refetching
from pricecast.plans.common import SNAPSHOT_RUN_TS, build_watchlist_settings
from pricecast.sources.datasets import read_table


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that passed cleaning but violate data quality rules, before training."""
    return price_history.find_rule_violations(
        read_table(spark, data_dir, "stock_prices")
    )


def market_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active symbols traded on each weekday to distinguish market days from holidays."""
    return price_history.build_market_calendar(
        read_table(spark, data_dir, "stock_prices")
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market days missing within each symbol's history, as date ranges to refetch."""
    return price_history.find_trading_gaps(read_table(spark, data_dir, "stock_prices"))


def incremental_fetch_plan(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Return the date ranges the next run needs to fetch, avoiding a reload of the full window."""
    prices = read_table(spark, data_dir, "stock_prices")
    return refetching.fetch_plan(
        prices, build_watchlist_settings(spark, data_dir, run_ts)
    )


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series onto a daily calendar to align with calendar-day forecasts."""
    return price_history.forward_fill_closes(
        read_table(spark, data_dir, "stock_prices")
    )


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and dividends, which distort forecasts trained on unadjusted closes."""
    return price_history.detect_adjustment_events(
        read_table(spark, data_dir, "stock_prices")
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with month-over-month returns."""
    return price_history.aggregate_monthly_bars(
        read_table(spark, data_dir, "stock_prices")
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, moving average, volatility and drawdown as forecast context."""
    return price_history.compute_rolling_stats(
        read_table(spark, data_dir, "stock_prices")
    )
