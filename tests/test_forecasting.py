"""Tests for forecasting methods against hand-calculated values and reference implementations."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.forecasting import (
    METHODS,
    daily_panel,
    fit,
    forecast,
    forecast_weekdays,
    learned,
)
from pricecast.forecasting.consensus import build_consensus_forecast
from pricecast.forecasting.evaluation import predict_holdout
from pricecast.forecasting.intervals import compute_drift_intervals
from pricecast.forecasting.panel import summarize_windows
from pricecast.forecasting.regression import (
    fit_least_squares,
    fit_pooled_autoregression,
)
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows

SERIES = {
    "LINE": {0: 10, 1: 12, 2: 14, 3: 16},
    "GAP": {0: 10, 3: 13, 4: 14},
    "KINK": {0: 10, 1: 16, 2: 13},
    "FLAT": {0: 5, 1: 5},
    "ONE": {0: 7},
    "INFINITE": {0: 1, 1: math.inf, 2: 3},
}
LINEAR_FORECASTS = {"LINE": (18, 20), "GAP": (15, 16), "FLAT": (5, 5)}
EXPECTED_FORECASTS = {
    "naive": {"LINE": (16, 16), "GAP": (14, 14), "KINK": (13, 13), "FLAT": (5, 5)},
    "drift": LINEAR_FORECASTS | {"KINK": (14.5, 16)},
    "best": LINEAR_FORECASTS | {"KINK": (14.5, 16)},
    "trend": LINEAR_FORECASTS | {"KINK": (16, 17.5)},
    "weekly": LINEAR_FORECASTS | {"KINK": (16, 17.5)},
    "robust_trend": LINEAR_FORECASTS | {"KINK": (16, 17.5)},
    "holt": LINEAR_FORECASTS | {"KINK": (23.05, 28.6)},
}


def make_panel_df(spark, series):
    rows = [
        (name, day(n), float(y))
        for name, points in series.items()
        for n, y in points.items()
    ]
    return make_df(spark, "series string, ts date, value double", rows).repartition(3)


def make_random_walks(count, days, momentum=0.0):
    rng = np.random.default_rng(7)
    log_returns = rng.normal(0, 0.004, (count, days))
    for n in range(1, days):
        log_returns[:, n] += momentum * log_returns[:, n - 1]
    levels = rng.uniform(1, 500, (count, 1)) * np.exp(log_returns.cumsum(axis=1))
    return {f"S{index}": dict(enumerate(row)) for index, row in enumerate(levels)}


@pytest.mark.parametrize("method", EXPECTED_FORECASTS)
def test_methods_match_hand_calculated_forecasts(spark, method):
    expected = [
        (name, day(max(SERIES[name]) + step), float(value))
        for name, values in EXPECTED_FORECASTS[method].items()
        for step, value in enumerate(values, 1)
    ]
    forecast_df = forecast(make_panel_df(spark, SERIES), method, horizon=2)
    assert_same_rows(
        collect_sorted_rows(forecast_df, "series", "ts", "forecast"), expected
    )


@pytest.mark.parametrize("method", METHODS)
def test_every_method_skips_invalid_series_and_accepts_empty_input(spark, method):
    duplicates_df = make_panel_df(
        spark, {"TWICE": {0: 1}, "AGAIN": {0: 1, 64: 2, 200: 3}}
    )
    panel_df = make_panel_df(spark, SERIES | {"TWICE": {0: 2}, "AGAIN": {64: 2}}).union(
        duplicates_df
    )
    models = {row.series: row for row in fit(panel_df, method).collect()}
    skipped = {name: row.status for name, row in models.items() if row.level is None}
    assert skipped == {
        "ONE": "too_short",
        "INFINITE": "not_finite",
        "TWICE": "repeated_date",
        "AGAIN": "repeated_date",
    }
    assert (models["FLAT"].level, models["FLAT"].slope) == (5, 0)
    assert forecast(make_panel_df(spark, {}), method).collect() == []


def test_invalid_arguments_raise_value_error(spark):
    panel_df = make_panel_df(spark, SERIES)
    for kwargs in (
        {"horizon": 0},
        {"horizon": 100_000},
        {"method": "guess"},
        {"method": "holt", "alpha": 1.5},
        {"method": "robust_trend", "sigmas": 0.5},
    ):
        with pytest.raises(ValueError):
            forecast(panel_df, **kwargs)


def test_robust_trend_removes_one_masked_outlier_per_pass(spark):
    panel_df = make_panel_df(
        spark, {"A": {n: 100 + n for n in range(60)} | {59: 1e6, 20: 1e4, 30: 300}}
    )
    for max_passes, expected_removed in [(0, 0), (1, 1), (2, 2), (10, 3)]:
        model = fit(panel_df, "robust_trend", max_passes=max_passes).first()
        assert model.removed_count == expected_removed
    assert (model.last_date, model.level, model.slope) == (
        day(59),
        pytest.approx(159),
        pytest.approx(1),
    )


def test_best_method_is_selected_on_per_series_holdout(spark):
    series = {
        "RISING": {n: n for n in range(30)},
        "LEVELLED": {n: min(n, 50) for n in range(40, 90)},
        "BAD_START": {n: n for n in range(1, 300)} | {0: 100},
    }
    assert collect_sorted_rows(
        fit(make_panel_df(spark, series), "best"), "series", "chosen"
    ) == [
        ("BAD_START", "TREND"),
        ("LEVELLED", "NAIVE"),
        ("RISING", "DRIFT"),
    ]


def test_weekly_method_extrapolates_trend_and_seasonality(spark):
    def compute_value(n):
        return 100.0 + 2 * n + [0, -30, -40, 5, 3, 1, 9][n % 7]

    panel_df = make_panel_df(
        spark, {"A": {n: compute_value(n) for n in range(25) if n not in (3, 11)}}
    )
    forecast_df = forecast(panel_df, "weekly", horizon=9)
    expected = [(day(n), compute_value(n)) for n in range(25, 34)]
    assert_same_rows(collect_sorted_rows(forecast_df, "ts", "forecast"), expected)
    with pytest.raises(ValueError, match="calendar days"):
        forecast_weekdays(panel_df, "weekly")


def test_weekly_seasonality_ramps_up_linearly_with_series_length(spark):
    # Series that end on a Sunday, with 150 on Mondays and 100 on all other days.
    series = {
        f"{size:02}": {n: 150 if n % 7 == 3 else 100 for n in range(31 - size, 31)}
        for size in range(7, 25)
    }
    forecast_df = forecast(make_panel_df(spark, series), "weekly", horizon=1)
    rows = collect_sorted_rows(forecast_df, "series", "weekday_effects", "forecast")
    assert [row[1][0] for row in rows] == pytest.approx(
        [50 * min(n / 14, 1) for n in range(18)]
    )
    monday_forecasts = {int(size): predicted for size, _, predicted in rows}
    assert abs(monday_forecasts[14] - monday_forecasts[13]) < 5 and monday_forecasts[
        21
    ] == pytest.approx(150)


def test_consensus_weights_models_by_historical_accuracy(spark):
    def compute_consensus(**models):
        rows = [
            ("A", day(n), name, float(y))
            for name in models
            for n, y in models[name].items()
        ]
        forecast_df = make_df(
            spark, "symbol string, ts date, model_name string, y double", rows
        )
        return collect_sorted_rows(
            build_consensus_forecast(
                forecast_df.withColumnRenamed("y", "predicted_close"), prices_df
            )
        )

    prices_df = make_df(
        spark, "symbol string, trade_date date, close double", [("A", day(0), 10.0)]
    )
    # The squared errors are 1 and 4, so the model with no error history is assigned 2.5.
    assert_same_rows(
        compute_consensus(
            GOOD={0: 11, 1: 20, 2: 20}, POOR={0: 8, 1: 30}, NEW={2: 34, 3: math.nan}
        ),
        [("A", day(1), 22, 2, 20, 30), ("A", day(2), 24, 2, 20, 34)],
    )
    assert_same_rows(
        compute_consensus(
            EXACT={0: 10, 1: 100, 2: 100}, POOR={0: 8, 1: 200, 2: 200}, NEW={2: 100}
        ),
        [("A", day(1), 100, 2, 100, 200), ("A", day(2), 100, 3, 100, 200)],
    )
    assert_same_rows(
        compute_consensus(NEW={1: 10}, NEWER={1: 20}), [("A", day(1), 15, 2, 10, 20)]
    )


def test_weekday_forecasts_skip_weekends(spark):
    friday_to_thursday = {"A": {0: 10, 1: 999, 6: 14}}
    forecast_df = forecast_weekdays(make_panel_df(spark, friday_to_thursday), horizon=2)
    assert collect_sorted_rows(forecast_df, "last_date", "ts", "forecast") == [
        (day(6), day(7), 15),
        (day(6), day(10), 16),
    ]


def test_daily_panel_supports_arbitrary_source_schema(spark):
    timestamps = [datetime(2024, 3, n, 12) for n in (1, 2)]
    sales_df = make_df(
        spark,
        "shop int, item string, sold_at timestamp_ntz, units int",
        [
            (1, "a", timestamps[0], 1),
            (1, "a", timestamps[0], 1),
            (1, "a", timestamps[1], 5),
            (1, "a", None, 9),
        ],
    )
    panel_df = daily_panel(sales_df, F.struct("shop", "item"), "sold_at", "units")
    forecast_df = forecast(panel_df, horizon=1)
    assert collect_sorted_rows(forecast_df, "series.*", "ts", "forecast") == [
        (1, "a", day(2), 8)
    ]


def test_window_summaries_match_per_window_filtering(spark):
    rng = random.Random(3)
    series = {
        name: {n: rng.choice([n, n, -n, math.inf]) for n in rng.sample(range(12), size)}
        for name, size in (("A", 8), ("B", 3), ("C", 0))
    }
    bounds = [None, *range(-1, 14, 2)]
    windows, expected = [], []
    for name, points in series.items():
        for start, end in (
            (a, b) for a in bounds for b in bounds if None in (a, b) or a <= b
        ):
            offsets = [n for n in range(start or -9, end or 99) if n in points]
            windows.append((name, start and day(start), end and day(end)))
            endpoints = [offsets[0], offsets[-1]] if offsets else []
            endpoint_fields = [
                *map(day, endpoints),
                *(float(points[n]) for n in endpoints),
            ] or [None] * 4
            has_infinite = any(math.isinf(points[n]) for n in offsets)
            expected.append(
                (*windows[-1], len(offsets), *endpoint_fields, has_infinite)
            )
    windows_df = make_df(spark, "series string, start date, end date", windows)
    summaries_df = summarize_windows(make_panel_df(spark, series), windows_df)
    assert_same_rows(collect_sorted_rows(summaries_df.drop("status")), expected)


def test_prediction_intervals_have_expected_coverage_on_random_walks(spark):
    panel_df = make_panel_df(spark, make_random_walks(count=300, days=74))
    intervals_df = compute_drift_intervals(panel_df.filter(F.col("ts") < day(60)))
    is_covered = F.col("value").between(F.col("lower_bound"), F.col("upper_bound"))
    (coverage,) = (
        intervals_df.join(panel_df, ["series", "ts"])
        .agg(F.avg(is_covered.cast("int")))
        .first()
    )
    assert 0.92 < coverage < 0.98


def test_least_squares_matches_numpy_and_detects_rank_deficiency(spark):
    values = np.random.default_rng(5).normal(size=(50, 3)) * [1, 1e6, 1e-3]
    train_df = make_df(spark, "a double, b double, y double", values.tolist())
    expected, *_ = np.linalg.lstsq(values[:, :2], values[:, 2])
    model = fit_least_squares(train_df, ["a", "b"], "y")
    assert list(model.coefficients.values()) == pytest.approx(expected, rel=1e-9, abs=0)

    collinear_df = train_df.withColumn("b", F.col("a") * 3)
    for rank_deficient_df in (collinear_df, train_df.limit(1), train_df.limit(0)):
        assert fit_least_squares(rank_deficient_df, ["a", "b"], "y").coefficients == {
            "a": None,
            "b": None,
        }


def test_pooled_model_is_rank_deficient_for_constant_growth_rate(spark):
    model = fit_pooled_autoregression(
        make_panel_df(spark, {"A": {n: 1.01**n for n in range(30)}})
    )
    assert model.example_count == 26 and set(model.coefficients.values()) == {None}


def test_learned_model_captures_momentum_and_generalizes_to_unseen_series(spark):
    panel_df = make_panel_df(
        spark, make_random_walks(count=200, days=103, momentum=0.8)
    )
    history_df = panel_df.filter(F.col("ts") < day(100))
    holdout_df = panel_df.filter(F.col("ts") >= day(100))
    is_train = F.col("series") < "S2"
    model_df = fit(
        history_df.filter(~is_train),
        "learned",
        weights=learned.train(history_df.filter(is_train)),
    )
    mape_exprs = (
        F.avg(F.abs(F.col(name) / F.col("value") - 1))
        for name in ("forecast", "baseline")
    )
    model_error, baseline_error = (
        predict_holdout(model_df, holdout_df).agg(*mape_exprs).first()
    )
    assert model_error < 0.85 * baseline_error


def test_learned_model_extrapolates_trend_over_long_horizon(spark):
    rising_series = {
        f"S{k}": {n: 100 + k + n / 4 for n in range(300)} for k in range(40)
    }
    forecast_df = forecast(
        make_panel_df(spark, rising_series), "learned", horizon=30
    ).filter("series = 'S0'")
    by_step = dict(collect_sorted_rows(forecast_df, "step_no", "forecast"))
    assert (
        by_step[14] < by_step[15] < by_step[30] == pytest.approx(100 + 329 / 4, abs=1)
    )


def test_learned_model_is_robust_to_outliers_and_non_positive_series(spark):
    edge_cases = {
        "BAD_TICK": {0: 50, 1: 50, 2: 50, 3: 5000},
        "ZERO": {0: 0, 1: 0, 2: 0},
        "NEGATIVE": {0: -4, 5: -4},
    }
    panel_df = make_panel_df(
        spark, make_random_walks(count=20, days=80, momentum=0.8) | edge_cases
    )
    forecast_df = forecast(panel_df, "learned", horizon=400)
    is_edge_case = F.col("series").isin(*edge_cases)
    assert collect_sorted_rows(
        forecast_df.filter(is_edge_case).select("series", "forecast").distinct()
    ) == [
        ("BAD_TICK", 50),
        ("NEGATIVE", -4),
        ("ZERO", 0),
    ]
    assert forecast_df.filter(~is_edge_case & (F.col("forecast") <= 0)).isEmpty()
