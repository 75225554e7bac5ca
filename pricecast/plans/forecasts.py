"""Plans for model training and forecasting."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.forecasting import (
    daily_panel,
    fit,
    forecast,
    forecast_weekdays,
    panel,
    predict,
    watchlist_runs,
)
from pricecast.forecasting.consensus import build_consensus_forecast
from pricecast.forecasting.intervals import compute_drift_intervals
from pricecast.forecasting.model import predict_days_ahead
from pricecast.functions.dates import date_literal
from pricecast.jobs import forecast as jobs
from pricecast.operators.price_history import adjust_for_splits
from pricecast.operators.watchlists import get_watched_symbols
from pricecast.plans.common import (
    SNAPSHOT_RUN_TS,
    read_recent_panel,
    build_watchlist_settings,
    window_start,
    create_scratch_warehouse,
)
from pricecast.settings import DEFAULT_HORIZON, DEFAULT_LOOKBACK_DAYS
from pricecast.sources.datasets import read_table, read_tables
from pricecast.storage import Warehouse
from pricecast.storage.specs import FORECASTS

TRAINING_VIEW = "training_panel"


def refresh_forecasts(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Run the daily job to upsert the learned model's 14-day forecasts and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FORECASTS)
    settings = build_watchlist_settings(spark, data_dir, run_ts, method="learned")
    jobs.refresh_forecasts(
        warehouse, read_table(spark, data_dir, "stock_prices"), settings
    )
    return warehouse.forecasts.read()


def refresh_target_forecasts(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_RUN_TS,
    target: str = "adj_close",
) -> DataFrame:
    """Upsert forecasts of ``target`` alongside the close forecasts and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FORECASTS)
    settings = replace(
        build_watchlist_settings(spark, data_dir, run_ts), target=target, model=target
    )
    jobs.refresh_forecasts(
        warehouse, read_table(spark, data_dir, "stock_prices"), settings
    )
    return warehouse.forecasts.read()


def training_panel(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Return the daily job's training data and register it as the ``training_panel`` temp view."""
    prices = read_table(spark, data_dir, "stock_prices")
    closes = jobs.training_panel(
        prices, build_watchlist_settings(spark, data_dir, run_ts)
    ).select("series", F.col("ts").cast("timestamp_ntz"), F.col("value").alias("close"))
    closes.createOrReplaceTempView(TRAINING_VIEW)
    return spark.table(TRAINING_VIEW)


def series_status(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Report whether each watchlist symbol is trainable, with the reason if it is skipped."""
    prices, watchlist = read_tables(spark, data_dir, "stock_prices", "watchlist")
    return panel.get_series_status(
        prices, get_watched_symbols(spark, watchlist), window_start(run_ts)
    )


def model_fit_and_save(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Save a full-history drift model, overwrite it with a fit on the last year, and reload it."""
    warehouse = Warehouse.scratch(spark)
    prices = read_table(spark, data_dir, "stock_prices")
    for lookback_days in (None, DEFAULT_LOOKBACK_DAYS):
        jobs.train_model(warehouse, "drift", prices, "drift", lookback_days, run_ts)
    model = jobs.load_model(warehouse, "drift").filter(panel.is_trainable())
    return model.withColumnsRenamed(
        {"series": "symbol", "last_value": "last_close"}
    ).select(
        "symbol",
        "model_name",
        "observations",
        "first_date",
        "last_date",
        "last_close",
        "slope",
    )


def forecast_drift(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_RUN_TS,
    horizon: int = 30,
) -> DataFrame:
    """Train and save a drift model, then forecast each symbol from it without rereading prices."""
    warehouse = Warehouse.scratch(spark)
    prices = read_table(spark, data_dir, "stock_prices")
    jobs.train_model(warehouse, "drift", prices, "drift", DEFAULT_LOOKBACK_DAYS, run_ts)
    predictions = predict(jobs.load_model(warehouse, "drift"), horizon)
    return _select_predicted_closes(
        predictions, "model_name", F.lit(horizon).alias("horizon_d")
    )


def forecast_naive(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol by carrying its last close forward (the naive baseline)."""
    return _select_predicted_closes(
        _forecast_recent(spark, data_dir, run_ts, "naive"), "model_name"
    )


def forecast_trend(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol using a least-squares linear trend fitted to its recent closes."""
    return _select_predicted_closes(
        _forecast_recent(spark, data_dir, run_ts, "trend"), "model_name"
    )


def forecast_weekly(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol using a linear trend with day-of-week seasonality."""
    return _select_predicted_closes(
        _forecast_recent(spark, data_dir, run_ts, "weekly"), "model_name"
    )


def forecast_split_adjusted(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Compute drift forecasts from split-adjusted closes, so splits do not count as price drops."""
    is_recent = F.col("trade_date") >= date_literal(window_start(run_ts))
    adjusted_prices = adjust_for_splits(
        read_table(spark, data_dir, "stock_prices").filter(is_recent)
    )
    return _select_predicted_closes(
        forecast(panel.price_panel(adjusted_prices), "drift", keyed=True)
    )


def forecast_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble pending stored forecasts, weighting each model by its past accuracy per symbol."""
    return build_consensus_forecast(
        *read_tables(spark, data_dir, "forecasts", "stock_prices")
    )


def forecast_holt(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol using Holt's exponential smoothing of level and trend."""
    return _select_predicted_closes(
        _forecast_recent(spark, data_dir, run_ts, "holt"), "model_name"
    )


def tune_holt(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Return each symbol's tuned Holt smoothing parameters and one-day-ahead forecast."""
    model = fit(read_recent_panel(spark, data_dir, run_ts), "tuned_holt", keyed=True)
    model = model.filter(panel.is_trainable())
    next_close = predict_days_ahead(F.lit(1)).alias("next_close")
    return model.select(F.col("series").alias("symbol"), "alpha", "beta", next_close)


def forecast_robust_trend(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol using a linear trend that is refitted until no outliers remain."""
    return _select_predicted_closes(
        _forecast_recent(spark, data_dir, run_ts, "robust_trend"), "removed_count"
    )


def select_best_method(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol using the simple method that scored best on its two-week holdout."""
    holdout_start = run_ts.date() - timedelta(days=DEFAULT_HORIZON)
    closes = read_recent_panel(spark, data_dir, run_ts)
    predictions = forecast(closes, "best", keyed=True, holdout_start=holdout_start)
    return _select_predicted_closes(predictions, F.col("chosen").alias("model_name"))


def forecast_intervals(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Compute drift forecasts with 95% prediction intervals that widen with the horizon."""
    predictions = compute_drift_intervals(read_recent_panel(spark, data_dir, run_ts))
    return _select_predicted_closes(predictions, "lower_bound", "upper_bound")


def forecast_trading_days(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each symbol's adjusted close for the next 14 weekdays."""
    adjusted_closes = read_recent_panel(spark, data_dir, run_ts, target="adj_close")
    predictions = forecast_weekdays(adjusted_closes, keyed=True)
    return predictions.select("series", "ts", "step_no", "forecast").withColumnsRenamed(
        {"series": "symbol", "forecast": "predicted_adj_close"}
    )


def forecast_by_settings(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Forecast each watchlist using its configured lookback, horizon and model options."""
    return watchlist_runs.forecast_watchlists(
        *_read_watchlist_inputs(spark, data_dir), run_ts.date()
    )


def forecast_run_status(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Report whether each watchlist's forecast run would succeed, be skipped or fail, and why."""
    return watchlist_runs.get_watchlist_status(
        *_read_watchlist_inputs(spark, data_dir), run_ts.date()
    )


def forecast_daily_replay(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_RUN_TS,
    days: int = 30,
) -> DataFrame:
    """Backfill an empty forecast table as if the daily job had run for the last ``days`` days."""
    warehouse = Warehouse.scratch(spark)
    prices = read_table(spark, data_dir, "stock_prices")
    first_run_date = run_ts.date() - timedelta(days=days)
    jobs.backfill_forecasts(
        warehouse,
        prices,
        build_watchlist_settings(spark, data_dir, run_ts),
        first_run_date,
    )
    return warehouse.forecasts.read()


def forecast_any_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trend forecaster to non-price data: daily shipped quantity per supplier."""
    line_items = read_table(spark, data_dir, "lineitem")
    daily_quantities = daily_panel(
        line_items, series="l_suppkey", time="l_shipdate", target="l_quantity"
    )
    return forecast(daily_quantities, "trend", keyed=True).select(
        "series", "ts", "forecast"
    )


def _forecast_recent(
    spark: SparkSession, data_dir: str, run_ts: datetime, method: str
) -> DataFrame:
    return forecast(read_recent_panel(spark, data_dir, run_ts), method, keyed=True)


def _select_predicted_closes(
    predictions: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return predictions.select(
        F.col("series").alias("symbol"),
        "ts",
        F.col("forecast").alias("predicted_close"),
        *extra_columns
    )


def _read_watchlist_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    closes = panel.price_panel(read_table(spark, data_dir, "stock_prices"))
    return [closes, *read_tables(spark, data_dir, "watchlist", "forecast_settings")]
