"""Forecast methods built on mergeable aggregates, which shuffle one row per series per task.

Every method produces a *line*: a struct of the ``level`` at the series' last date and the
``slope`` per day. Naive, drift and trend follow Hyndman and Athanasopoulos, *Forecasting:
Principles and Practice*. Time is measured in days, not rows, to account for gaps in a series.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.forecasting.panel import summarize
from pricecast.functions.dates import date_literal

# Errors within this tolerance are treated as tied, to allow for floating-point noise.
ERROR_TOLERANCE = 1e-9


def line(level: Column, slope: Column) -> Column:
    """Build a line struct from ``level`` and ``slope``."""
    return F.struct(level.alias("level"), slope.alias("slope"))


def naive_line(ts: Column, value: Column) -> Column:
    """Aggregate to a flat line at the last value. All line aggregates skip rows with null ``ts``."""
    return line(F.max_by(value, ts), F.lit(0.0))


def drift_line(ts: Column, value: Column) -> Column:
    """Aggregate to the line through the first and last points."""
    first_value = F.min_by(value, ts)
    last_value = F.max_by(value, ts)
    return line(
        last_value,
        F.try_divide(last_value - first_value, F.datediff(F.max(ts), F.min(ts))),
    )


def trend_line(ts: Column, value: Column) -> Column:
    """Aggregate to the least-squares regression line."""
    day = F.unix_date(ts)
    slope = F.regr_slope(value, day)
    return line(F.regr_avgy(value, day) + slope * (F.max(day) - F.avg(day)), slope)


def drift_slope_from_summary() -> Column:
    """Compute the drift slope from a series' summary columns."""
    change = F.col("last_value") - F.col("first_value")
    return F.try_divide(change, F.datediff("last_date", "first_date"))


# Ordered simplest first, because ties go to the earliest entry.
CANDIDATE_METHODS = {"NAIVE": naive_line, "DRIFT": drift_line, "TREND": trend_line}


def fit_naive(panel: DataFrame) -> DataFrame:
    """Fit a naive model, which repeats each series' last value."""
    return summarize(panel, line=naive_line(F.col("ts"), F.col("value")))


def fit_drift(panel: DataFrame) -> DataFrame:
    """Fit a drift model, which extrapolates each series' average daily change."""
    return summarize(panel, line=drift_line(F.col("ts"), F.col("value")))


def fit_trend(panel: DataFrame) -> DataFrame:
    """Fit a least-squares linear trend to each series."""
    return summarize(panel, line=trend_line(F.col("ts"), F.col("value")))


def candidate_fit_aggregates(training_ts: Column) -> dict[str, Column]:
    """Return aggregates that fit every candidate to the rows where ``training_ts`` is not null."""
    return {
        "train_count": F.count(training_ts),
        "trained_until": F.max(training_ts),
        "trials": _fit_candidates(training_ts),
    }


def collect_holdout_points() -> Column:
    """Collect the holdout points into the sorted array column ``tests``.

    Aggregate this separately from :func:`candidate_fit_aggregates`: a single array aggregate makes
    Spark sort all its input and evaluate the other aggregates without code generation.
    """
    return F.sort_array(F.collect_list(F.struct("ts", "value"))).alias("tests")


def compute_candidate_errors() -> Column:
    """Compute the mean absolute error on ``tests`` for each candidate in ``trials``, in order."""

    def mean_absolute_error(candidate: Column) -> Column:
        def add_error(acc: Column, point: Column) -> Column:
            predicted = candidate.level + candidate.slope * F.datediff(
                point.ts, "trained_until"
            )
            return acc + F.abs(predicted - point.value)

        return F.try_divide(
            F.aggregate("tests", F.lit(0.0), add_error), F.size("tests")
        )

    return F.transform("trials", mean_absolute_error)


def fit_best(
    panel: DataFrame, holdout_start: date | None = None, holdout_days: int = 14
) -> DataFrame:
    """Select the candidate with the lowest holdout error per series and fit it to the full series.

    The holdout begins at ``holdout_start`` if given; otherwise it is each series' last
    ``holdout_days``. Falls back to drift when there is too little training or holdout data to
    compare candidates. The ``chosen`` column holds the name of the selected method.
    """
    if holdout_start is None:
        cutoff_date = F.date_sub(
            F.max("ts").over(Window.partitionBy("series")), holdout_days - 1
        )
    else:
        cutoff_date = date_literal(holdout_start)
    points = panel.withColumn(
        "training_ts", F.when(F.col("ts") < cutoff_date, F.col("ts"))
    )
    holdout = (
        points.filter(F.isnull("training_ts"))
        .groupBy("series")
        .agg(collect_holdout_points())
    )
    scored = (
        summarize(
            points,
            lines=_fit_candidates(F.col("ts")),
            **candidate_fit_aggregates(F.col("training_ts"))
        )
        .join(holdout, "series", "left")
        .withColumn("errors", compute_candidate_errors())
    )

    method_names = list(CANDIDATE_METHODS)
    is_best = F.transform(
        "errors", lambda error: error <= F.array_min("errors") + ERROR_TOLERANCE
    )
    can_compare = (F.col("train_count") >= 2) & F.isnotnull("tests")
    best_index = F.array_position(is_best, True) - 1
    chosen_index = F.when(can_compare, best_index).otherwise(
        method_names.index("DRIFT")
    )
    return scored.withColumn("choice", chosen_index.cast("int")).withColumns(
        {
            "line": F.get("lines", "choice"),
            "chosen": F.get(F.lit(method_names), "choice"),
        }
    )


def _fit_candidates(ts: Column) -> Column:
    return F.array(
        *(fit_line(ts, F.col("value")) for fit_line in CANDIDATE_METHODS.values())
    )
