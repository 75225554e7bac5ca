"""A global forecasting model trained across all series.

Each observation provides training examples with lagged returns as features and future returns as
targets. Returns are relative to the current value, so series of any scale share one model and new
series benefit from existing ones. A ridge regression predicts the return at any lead time up to
the horizon as a level term plus a slope term that grows with the lead time. There is no intercept,
so a constant series gets a flat forecast.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricecast.forecasting.lines import line
from pricecast.forecasting.panel import summarize
from pricecast.forecasting.regression import LinearModel, product_sums, solve
from pricecast.functions.numeric import clip
from pricecast.session import materialize
from pricecast.settings import DEFAULT_HORIZON

# Feature lags, in number of observations.
LAGS = (1, 5, 20, 60)

_FEATURES = [f"{component}_{lag}" for component in ("level", "slope") for lag in LAGS]
_BAD_TICK_FACTOR = 20
# Limits on returns over the default horizon. They scale with the square root of longer horizons.
_MAX_RETURN = 0.4
_MAX_CORRECTION = 0.25
_PRIOR_EXAMPLES = 5_000


def train(panel: DataFrame, horizon: int = DEFAULT_HORIZON) -> LinearModel:
    """Train the global model for lead times up to ``horizon`` days, in one pass over the panel."""
    return _fit_weights(_aggregate_training_stats(panel, horizon))


def fit_learned(
    panel: DataFrame, horizon: int = DEFAULT_HORIZON, weights: LinearModel | None = None
) -> DataFrame:
    """Fit each series' line using the global ``weights``, trained in the same pass if not given.

    The level and slope are clipped to a plausible return over the horizon, so prices stay positive.
    """
    if weights:
        stats_df = summarize(_with_lagged_returns(panel), **_latest_state_aggregates())
    else:
        stats_df = materialize(_aggregate_training_stats(panel, horizon))
        weights = _fit_weights(stats_df)

    def predict_return(component: str) -> Column:
        return sum(
            weights.coefficients[f"{component}_{lag}"] * F.col(f"move_{lag}")
            for lag in LAGS
        )

    level = F.col("anchor") + F.abs("anchor") * clip(
        predict_return("level"), _MAX_CORRECTION
    )
    max_factor = 1 + _MAX_CORRECTION * math.sqrt(max(horizon / DEFAULT_HORIZON, 1))
    trend = F.least(predict_return("slope") * horizon, F.lit(max_factor - 1))
    slope = F.abs(level) * F.greatest(trend, F.lit(1 / max_factor - 1)) / horizon
    return stats_df.withColumn("line", line(level, slope))


def _aggregate_training_stats(panel: DataFrame, horizon: int) -> DataFrame:
    """Aggregate each series' summary, latest state, example count and cross-product ``sums``."""

    def build_target(lead: int) -> Column:
        days = F.datediff(F.lead("ts", lead).over(_series_window()), "ts")
        max_return = _MAX_RETURN * F.sqrt(F.greatest(days / DEFAULT_HORIZON, F.lit(1)))
        future_return = _return_from_anchor(
            F.lead("anchor", lead).over(_series_window()), max_return
        )
        return F.struct(
            F.lit(lead).alias("lead"), days.alias("days"), future_return.alias("target")
        )

    # Noise grows with the square root of the lead time; rescale so long leads do not dominate.
    noise_scale = F.when(
        F.col("days").between(1, horizon) & F.isnotnull("target"), F.sqrt("days")
    )
    training_columns = {"target": F.col("target") / noise_scale}
    for lag in LAGS:
        training_columns[f"level_{lag}"] = F.col(f"move_{lag}") / noise_scale
        training_columns[f"slope_{lag}"] = (
            F.col(f"move_{lag}") * F.col("days") / noise_scale
        )
    first_lead_columns = {
        name: F.when(F.col("lead") == 1, F.col(name)) for name in ("ts", "value")
    }
    examples_df = (
        _with_lagged_returns(panel)
        .withColumn("outcomes", F.array(*map(build_target, _get_target_leads(horizon))))
        .select("*", F.inline("outcomes"))
        .withColumns(training_columns | first_lead_columns)
    )
    sums = F.array(*product_sums(_FEATURES, "target"))
    return summarize(
        examples_df, examples=F.count("target"), sums=sums, **_latest_state_aggregates()
    )


def _fit_weights(stats_df: DataFrame) -> LinearModel:
    sums = (F.sum(F.col("sums")[i]) for i in range(math.comb(len(_FEATURES) + 2, 2)))
    ((count, totals),) = stats_df.agg(F.sum("examples"), F.array(*sums)).collect()
    return solve(_FEATURES, count or 0, totals, _PRIOR_EXAMPLES)


def _latest_state_aggregates() -> dict[str, Column]:
    return {
        name: F.max_by(name, "ts")
        for name in ("anchor", *(f"move_{lag}" for lag in LAGS))
    }


def _get_target_leads(horizon: int) -> list[int]:
    """Return target leads in observations: the horizon's weekday count, repeatedly halved to 1."""
    max_lead = max(horizon * 5 // 7, 1)
    return [max_lead >> shift for shift in range(max_lead.bit_length())]


def _with_lagged_returns(panel: DataFrame) -> DataFrame:
    """Add ``anchor`` (the value, or the rolling median for a bad tick) and its lagged returns."""
    recent_values = F.array(
        "value", *(F.lag("value", lag).over(_series_window()) for lag in (1, 2))
    )
    median = F.when(F.isnotnull(F.col("recent")[2]), F.sort_array("recent")[1])
    is_bad_tick = ~F.try_divide("value", median).between(
        1 / _BAD_TICK_FACTOR, _BAD_TICK_FACTOR
    )
    lagged_returns = {
        f"move_{lag}": F.coalesce(
            -_return_from_anchor(F.lag("anchor", lag).over(_series_window())),
            F.lit(0.0),
        )
        for lag in LAGS
    }
    return (
        panel.withColumn("recent", recent_values)
        .withColumn("anchor", F.when(is_bad_tick, median).otherwise(F.col("value")))
        .withColumns(lagged_returns)
    )


def _return_from_anchor(
    value: Column, max_return: Column | float = _MAX_RETURN
) -> Column:
    """Compute the return from the anchor to ``value``; null if large enough to imply a split."""
    relative_change = F.try_divide(value - F.col("anchor"), F.abs("anchor"))
    return F.when(F.abs(relative_change) <= max_return, relative_change)


def _series_window() -> WindowSpec:
    return Window.partitionBy("series").orderBy("ts")
