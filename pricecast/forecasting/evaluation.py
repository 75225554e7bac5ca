"""Forecast accuracy metrics and backtesting."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.forecasting.lines import (
    CANDIDATE_METHODS,
    ERROR_TOLERANCE,
    collect_holdout_points,
    candidate_fit_aggregates,
    compute_candidate_errors,
)
from pricecast.forecasting.model import predict_days_ahead
from pricecast.forecasting.panel import is_trainable
from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_finite, is_usable_price
from pricecast.operators.bar_loads import filter_from_min_date
from pricecast.operators.merging import keep_latest
from pricecast.operators.skew import salted_join
from pricecast.settings import DEFAULT_HORIZON, DEFAULT_LOOKBACK_DAYS


def with_actuals(
    forecasts: DataFrame,
    prices: DataFrame,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join forecasts to the valid ``close`` for their date; add ``error`` and ``relative_error``.

    The errors are null if the prediction is not finite or there is no valid close. If forecasts
    are skewed on the join key (symbol and date), pass the columns to salt by as ``spread_by``.
    """
    closes = filter_from_min_date(prices, forecasts, "ts").filter(
        is_usable_price("close")
    )
    actuals = closes.select("symbol", F.col("trade_date").alias("ts"), "close")
    error = F.when(
        is_finite("predicted_close"), F.col("predicted_close") - F.col("close")
    )
    if spread_by:
        joined_df = salted_join(forecasts, actuals, ["symbol", "ts"], spread_by, how)
    else:
        joined_df = forecasts.join(actuals, ["symbol", "ts"], how)
    return joined_df.withColumns(
        {"error": error, "relative_error": F.abs(error) / F.col("close")}
    )


def get_scored_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the rows of :func:`with_actuals` with a non-null error."""
    return with_actuals(forecasts.filter(is_finite("predicted_close")), prices)


def compute_accuracy(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute total and scored forecast counts and error metrics per symbol and model."""
    return (
        with_actuals(forecasts, prices, how="left")
        .groupBy("symbol", "model_name")
        .agg(
            F.count("*").alias("forecast_count"),
            F.count("error").alias("pair_count"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
            F.avg("error").alias("bias"),
            F.avg("relative_error").alias("mape"),
        )
    )


def daily_scores(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute MAE and MAPE per model and date, across all symbols and ``run_id`` values."""
    return (
        with_actuals(
            forecasts.filter(is_finite("predicted_close")), prices, spread_by=["run_id"]
        )
        .groupBy("model_name", "ts")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(F.abs("error")).alias("mae"),
            F.avg("relative_error").alias("mape"),
        )
    )


def compute_error_quantiles(
    forecasts: DataFrame, prices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the relative error per model, within 0.01% in rank."""
    estimates = F.percentile_approx(
        "relative_error", [pct / 100 for pct in percentiles], 10_000
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        get_scored_forecasts(forecasts, prices)
        .groupBy("model_name")
        .agg(F.count("*").alias("pair_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("pct", "approx_error"))
        .select("model_name", "pct", "pair_count", "approx_error")
    )


def compute_skill_by_lead(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each model's error per lead time with a naive baseline: the last close at training.

    A model is only useful at lead times where it outperforms the baseline.
    """

    def direction(name: str) -> Column:
        return F.signum(F.col(name) - F.col("baseline"))

    baseline_error = F.abs(F.col("baseline") - F.col("close")) / F.col("close")
    is_direction_hit = direction("predicted_close") * direction("close") > 0
    return (
        _score_with_baseline(forecasts, prices)
        .withColumn("lead_days", F.datediff("ts", "baseline_date"))
        .filter(F.col("lead_days") >= 1)
        .groupBy("model_name", "lead_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("relative_error").alias("model_mape"),
            F.avg(baseline_error).alias("baseline_mape"),
            F.count_if(is_direction_hit).alias("direction_hits"),
        )
    )


def _score_with_baseline(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return scored forecasts with the value and date of the last valid close before training day.

    This is an as-of join: forecasts and closes are unioned and ordered per symbol by the date they
    became available. Closes before the earliest training date are first reduced to the latest one.
    """
    training_date = F.col("trained_at").cast("date")
    min_training_date = forecasts.agg(F.min(training_date)).scalar()
    closes = prices.filter(is_usable_price("close")).select(
        "symbol",
        F.greatest(F.date_add("trade_date", 1), min_training_date).alias("known_on"),
        F.col("trade_date").alias("baseline_date"),
        F.col("close").alias("baseline"),
    )
    baselines = keep_latest(closes, ["symbol", "known_on"], "baseline_date")
    symbol_window = Window.partitionBy("symbol").orderBy(
        "known_on", F.asc_nulls_first("ts")
    )
    asof_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_fill_columns = {
        name: F.last(name, ignorenulls=True).over(asof_window)
        for name in ("baseline", "baseline_date")
    }
    return (
        get_scored_forecasts(forecasts, prices)
        .withColumn("known_on", training_date)
        .unionByName(baselines, allowMissingColumns=True)
        .withColumns(forward_fill_columns)
        .dropna(subset="ts")
    )


def backtest(
    panel: DataFrame,
    origins: Sequence[date],
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Compute MAE per series, origin and candidate method over ``horizon`` days from the origin.

    Each method is trained only on the ``lookback_days`` before the origin. All origins and methods
    are fitted in one pass; only partial aggregates and the few test points are shuffled.
    """
    ts = F.col("ts")
    start_date = date_literal(min(origins) - timedelta(days=lookback_days))
    end_date = date_literal(max(origins) + timedelta(days=horizon - 1))
    points = panel.filter(
        is_finite("value") & ts.between(start_date, end_date)
    ).withColumn(
        "origin_date", F.explode(F.array(*map(date_literal, sorted(set(origins)))))
    )
    group_keys = ["series", "origin_date"]
    offset = F.datediff(ts, "origin_date")
    test_df = (
        points.filter(offset.between(0, horizon - 1))
        .groupBy(group_keys)
        .agg(collect_holdout_points())
    )
    errors = F.map_from_arrays(
        F.lit(list(CANDIDATE_METHODS)), compute_candidate_errors()
    )
    return (
        points.filter(offset.between(-lookback_days, -1))
        .groupBy(group_keys)
        .agg(
            *(
                aggregate.alias(name)
                for name, aggregate in candidate_fit_aggregates(ts).items()
            )
        )
        .filter(F.col("train_count") >= 2)
        .join(test_df, group_keys)
        .withColumn("test_count", F.size("tests").cast("bigint"))
        .select("*", F.explode(errors).alias("model_name", "mae"))
        .withColumn(
            "mae", F.when(F.col("mae") < ERROR_TOLERANCE, 0.0).otherwise(F.col("mae"))
        )
        .select(
            "series", "origin_date", "model_name", "train_count", "test_count", "mae"
        )
    )


def get_max_lead_days(train_df: DataFrame, holdout_df: DataFrame) -> int:
    """Return the maximum number of days from a series' last training point to a holdout point."""
    train_end_dates, holdout_end_dates = (
        panel.groupBy("series").agg(F.max("ts").alias(name))
        for panel, name in ((train_df, "known"), (holdout_df, "wanted"))
    )
    return (
        train_end_dates.join(holdout_end_dates, "series")
        .agg(F.max(F.datediff("wanted", "known")))
        .first()[0]
        or 0
    )


def predict_holdout(model: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return holdout points with the model's ``forecast`` and a last-value ``baseline``."""
    return holdout_df.join(model.filter(is_trainable()), "series").select(
        "series",
        "ts",
        "value",
        F.col("last_value").alias("baseline"),
        predict_days_ahead(F.datediff("ts", "last_date")).alias("forecast"),
    )
