"""Fit a panel with a named forecast method and generate predictions from the model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting.iterative import fit_holt, fit_robust_trend, fit_tuned_holt
from pricecast.forecasting.learned import fit_learned
from pricecast.forecasting.lines import fit_best, fit_drift, fit_naive, fit_trend
from pricecast.forecasting.panel import is_trainable, mark_repeated_dates
from pricecast.forecasting.weekly import fit_weekly
from pricecast.functions.dates import is_weekday, weekday_from_number, weekday_number
from pricecast.schemas import LINE_ADJUSTMENTS
from pricecast.settings import DEFAULT_HORIZON, validate_horizon

METHODS: dict[str, Callable[..., DataFrame]] = {
    "naive": fit_naive,
    "drift": fit_drift,
    "trend": fit_trend,
    "weekly": fit_weekly,
    "best": fit_best,
    "holt": fit_holt,
    "tuned_holt": fit_tuned_holt,
    "robust_trend": fit_robust_trend,
    "learned": fit_learned,
}

# Methods that use map-side partial aggregation, so individual points are never shuffled.
AGGREGATE_METHODS = ("naive", "drift", "trend", "weekly")

# Diagnostic columns that some methods return alongside the fitted line.
_DIAGNOSTICS = ("chosen", "alpha", "beta", "removed_count")


def fit(
    panel: DataFrame,
    method: str = "drift",
    horizon: int = DEFAULT_HORIZON,
    *,
    keyed: bool = False,
    **options: object,
) -> DataFrame:
    """Fit a model with one row per series, forwarding ``options`` to the method.

    A series that is too short or has non-finite values or duplicate dates keeps its row, with the
    reason in ``status``; :func:`predict` skips it. Detecting duplicate dates takes an extra pass.
    Set ``keyed`` to skip that pass when the panel is known to be unique on series and date.
    ``horizon`` is used only by the learned method, which trains for that horizon.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {sorted(METHODS)}, not {method!r}")
    if method == "learned":
        options["horizon"] = horizon
    fitted = METHODS[method](panel, **options)
    if not keyed:
        fitted = mark_repeated_dates(fitted, panel)
    missing_adjustments = {
        name: F.lit(None).cast(data_type)
        for name, data_type in LINE_ADJUSTMENTS.items()
        if name not in fitted.columns
    }
    return fitted.withColumns(missing_adjustments).select(
        "series",
        F.lit(method.upper()).alias("model_name"),
        "status",
        "observations",
        "first_date",
        "last_date",
        "last_value",
        *(
            F.when(is_trainable(), F.col("line")[field]).alias(field)
            for field in ("level", "slope")
        ),
        *LINE_ADJUSTMENTS,
        *(name for name in _DIAGNOSTICS if name in fitted.columns),
    )


def predict_days_ahead(days: Column) -> Column:
    """Return a model row's prediction for the given number of days after its last date."""
    trend_value = F.col("level") + days * F.col("slope")
    weekday_effect = F.get("weekday_effects", F.weekday(F.date_add("last_date", days)))
    return trend_value + F.coalesce(weekday_effect, F.lit(0.0))


def explode_horizon(model: DataFrame, horizon: int | Column) -> DataFrame:
    """Explode each row into steps 1 to ``horizon``, with ``ts = last_date + step_no``."""
    if not isinstance(horizon, Column):
        validate_horizon(horizon)
    steps = model.withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn("ts", F.date_add("last_date", "step_no"))


def predict(model: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Return one row per fitted series and day ahead, adding ``step_no``, ``ts`` and ``forecast``."""
    steps = explode_horizon(model.filter(is_trainable()), horizon)
    return steps.withColumn("forecast", predict_days_ahead(F.col("step_no")))


def forecast(
    panel: DataFrame,
    method: str = "drift",
    horizon: int = DEFAULT_HORIZON,
    **options: object,
) -> DataFrame:
    """Fit and predict in one plan, over the calendar days after each series' last date."""
    return predict(fit(panel, method, horizon, **options), horizon)


def forecast_weekdays(
    panel: DataFrame,
    method: str = "drift",
    horizon: int = DEFAULT_HORIZON,
    **options: object,
) -> DataFrame:
    """Forecast ``horizon`` trading periods, excluding weekends from both history and forecast.

    Weekdays are mapped to consecutive day numbers, so this works with any method that does not
    itself depend on the calendar.
    """
    if method == "weekly":
        raise ValueError("the weekly method needs calendar days; use forecast instead")
    reindexed_panel = panel.filter(is_weekday("ts")).withColumn(
        "ts", F.date_from_unix_date(weekday_number("ts"))
    )
    date_columns = ("first_date", "last_date", "ts")
    return forecast(reindexed_panel, method, horizon, **options).withColumns(
        {name: weekday_from_number(F.unix_date(name)) for name in date_columns}
    )
