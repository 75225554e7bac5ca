"""Prediction intervals for the drift method, which treats a series as a random walk with drift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting.lines import ERROR_TOLERANCE, drift_slope_from_summary
from pricecast.forecasting.model import explode_horizon
from pricecast.forecasting.panel import is_trainable, collect_sorted_points, summarize
from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_finite
from pricecast.settings import DEFAULT_HORIZON


def compute_drift_intervals(
    panel: DataFrame, horizon: int = DEFAULT_HORIZON, z_score: float = 1.96
) -> DataFrame:
    """Return drift forecasts with ``lower_bound`` and ``upper_bound`` (95% interval by default).

    The width accounts for both the daily variance and the uncertainty in the estimated drift.
    Series with only two points get null bounds, as no degrees of freedom remain for the variance.
    """

    def squared_residual(point: Column, index: Column) -> Column:
        previous = F.get("points", index)
        gap = point.day - previous.day
        return (point.value - previous.value - F.col("slope") * gap) ** 2 / gap

    squared_residuals = F.transform(
        F.slice("points", 2, F.size("points")), squared_residual
    )
    sum_of_squares = F.aggregate(squared_residuals, F.lit(0.0), lambda acc, x: acc + x)
    model = (
        summarize(panel, points=collect_sorted_points())
        .filter(is_trainable())
        .withColumn("slope", drift_slope_from_summary())
        .withColumn("variance", F.try_divide(sum_of_squares, F.col("observations") - 2))
    )
    step = F.col("step_no")
    point_forecast = F.col("last_value") + step * F.col("slope")
    span_days = F.datediff("last_date", "first_date")
    margin = z_score * F.sqrt(F.col("variance") * step * (1 + step / span_days))
    return explode_horizon(model, horizon).select(
        "series",
        "step_no",
        "ts",
        point_forecast.alias("forecast"),
        (point_forecast - margin).alias("lower_bound"),
        (point_forecast + margin).alias("upper_bound"),
    )


def compute_interval_coverage(
    panel: DataFrame, cutoff: date, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute interval coverage per step, training before ``cutoff`` and testing on the rest.

    A ``coverage`` well below 95% means that the intervals are too narrow.
    """
    is_training = F.col("ts") < date_literal(cutoff)
    value = F.col("value")
    return (
        compute_drift_intervals(panel.filter(is_training), horizon)
        .dropna(subset="lower_bound")
        .join(panel.filter(~is_training & is_finite(value)), ["series", "ts"])
        .groupBy("step_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(value < F.col("lower_bound") - ERROR_TOLERANCE).alias("below"),
            F.count_if(value > F.col("upper_bound") + ERROR_TOLERANCE).alias("above"),
        )
        .withColumn(
            "coverage", 1 - (F.col("below") + F.col("above")) / F.col("pair_count")
        )
    )
