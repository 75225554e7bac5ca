"""Plans for evaluating stored forecasts and backtesting models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.forecasting import evaluation, fit, learned, price_panel
from pricecast.forecasting.intervals import compute_interval_coverage
from pricecast.forecasting.regression import fit_pooled_autoregression
from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_usable_price
from pricecast.jobs.forecast import load_weights, save_weights
from pricecast.plans.common import SNAPSHOT_RUN_TS, read_recent_panel
from pricecast.settings import DEFAULT_HORIZON, DEFAULT_LOOKBACK_DAYS
from pricecast.sources.datasets import read_table, read_tables
from pricecast.storage import Warehouse
from pricecast.storage.specs import build_pooled_model_spec


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against actual closes, per symbol and model."""
    return evaluation.compute_accuracy(
        *read_tables(spark, data_dir, "forecasts", "stock_prices")
    )


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the naive baseline (last close before training) by lead time."""
    return evaluation.compute_skill_by_lead(
        *read_tables(spark, data_dir, "forecasts", "stock_prices")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's relative error across all symbols."""
    return evaluation.compute_error_quantiles(
        *read_tables(spark, data_dir, "forecasts", "stock_prices")
    )


def backtest_rolling_origin(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_RUN_TS,
    months: int = 6,
) -> DataFrame:
    """Backtest the simple methods from the start of each recent month, without look-ahead bias."""
    run_month_index = run_ts.year * 12 + run_ts.month - 1
    past_months = (
        divmod(run_month_index - offset, 12) for offset in range(1, months + 1)
    )
    origins = [date(year, month + 1, 1) for year, month in past_months]
    closes = price_panel(read_table(spark, data_dir, "stock_prices"))
    return evaluation.backtest(closes, origins).withColumnRenamed("series", "symbol")


def backtest_interval_coverage(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Measure 95% prediction interval coverage, holding out the last two weeks of closes."""
    cutoff = run_ts.date() - timedelta(days=DEFAULT_HORIZON)
    return compute_interval_coverage(read_recent_panel(spark, data_dir, run_ts), cutoff)


def pooled_return_model(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Fit, save and return an AR(3) model of daily returns, pooled across all symbols."""
    warehouse = Warehouse.scratch(spark)
    save_weights(
        warehouse,
        "returns",
        fit_pooled_autoregression(read_recent_panel(spark, data_dir, run_ts)),
    )
    return warehouse.table(build_pooled_model_spec("returns")).read()


def global_model_holdout(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Return actual, baseline and predicted closes for a holdout of the last two weeks.

    The global model is trained on the year before the holdout period.
    """
    cutoff = run_ts.date() - timedelta(days=DEFAULT_HORIZON)
    prices = read_table(spark, data_dir, "stock_prices").filter(
        is_usable_price("close")
    )
    is_before_cutoff = F.col("ts") < date_literal(cutoff)
    train_df = price_panel(prices, cutoff - timedelta(DEFAULT_LOOKBACK_DAYS)).filter(
        is_before_cutoff
    )
    holdout_df = price_panel(prices, cutoff).filter(
        F.col("ts") < date_literal(run_ts.date())
    )

    warehouse = Warehouse.scratch(spark)
    horizon = max(evaluation.get_max_lead_days(train_df, holdout_df), DEFAULT_HORIZON)
    save_weights(warehouse, "holdout", learned.train(train_df, horizon))
    weights = load_weights(warehouse, "holdout")
    model = fit(train_df, "learned", horizon, keyed=True, weights=weights)
    return evaluation.predict_holdout(model, holdout_df).toDF(
        "symbol", "ts", "actual_close", "baseline_close", "predicted_close"
    )
