"""Tests for approximate plans: check sketches against exact results and models on holdout data."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pricecast.plans import (
    evaluation,
    evaluation_sql,
    feed_quality,
    feed_quality_sql,
    forecasts,
    forecasts_sql,
)
from pricecast.plans.common import SNAPSHOT_RUN_TS
from pricecast.sources.datasets import read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dataset")


def test_feed_cardinality_is_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(data_dir, feed_quality_sql.EXACT_FEED_CARDINALITY)
    estimates = collect_sorted_rows(
        feed_quality.approx_feed_cardinality(spark, str(data_dir))
    )
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_hot_symbols_include_all_heavy_hitters_and_exclude_rare_symbols(
    spark, data_dir
):
    counts = dict(run_sql(data_dir, feed_quality_sql.EXACT_SYMBOL_COUNTS)[1])
    total = sum(counts.values())
    estimates = feed_quality.approx_hot_symbols(spark, str(data_dir)).collect()
    hot_symbols = {symbol for symbol, count in counts.items() if count >= total / 100}
    assert hot_symbols <= {row.symbol for row in estimates}
    for symbol, approx_rows, total_rows in estimates:
        assert total_rows == total and counts[symbol] >= total / 200
        assert abs(approx_rows - counts[symbol]) <= total / 200


def test_error_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    errors_by_model = dict(run_sql(data_dir, evaluation_sql.SORTED_RELATIVE_ERRORS)[1])
    estimates = collect_sorted_rows(
        evaluation.approx_error_quantiles(spark, str(data_dir))
    )
    keys = [
        (model_name, pct)
        for model_name in sorted(errors_by_model)
        for pct in (50, 90, 99)
    ]
    assert [row[:2] for row in estimates] == keys
    for model_name, pct, count, estimate in estimates:
        errors = errors_by_model[model_name]
        min_rank = max(math.floor((pct / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((pct / 100 + 0.005) * count), count)
        assert (
            count == len(errors)
            and errors[min_rank - 1] <= estimate <= errors[max_rank - 1]
        )


def test_learned_forecasts_cover_all_valid_series_and_preserve_other_rows(
    spark, data_dir
):
    series = defaultdict(list)
    for symbol, ts, close in sorted(run_sql(data_dir, forecasts_sql.TRAINING_PANEL)[1]):
        series[symbol].append((ts.date(), close))
    merged = {
        row[:3]: row
        for row in collect_sorted_rows(
            forecasts.refresh_forecasts(spark, str(data_dir))
        )
    }
    existing = {
        row[:3]: row
        for row in collect_sorted_rows(read_table(spark, str(data_dir), "forecasts"))
    }

    starts_near_last_close = []
    for symbol, points in series.items():
        closes = [close for _, close in points]
        if len(closes) < 2 or not all(map(math.isfinite, closes)):
            continue
        keys = [
            (symbol, points[-1][0] + timedelta(days), "LEARNED")
            for days in range(1, 15)
        ]
        upserted = [merged.pop(key) for key in keys]
        for key, row in zip(keys, upserted, strict=True):
            existing.pop(key, None)
            assert math.isfinite(row[3]) and row[4:] == (
                SNAPSHOT_RUN_TS,
                14,
                SNAPSHOT_RUN_TS,
            )
            assert len(set(closes)) > 1 or row[3] == closes[0]
        starts_near_last_close.append(
            math.isclose(upserted[0][3], closes[-1], rel_tol=0.05)
        )
    assert sum(starts_near_last_close) >= 0.8 * len(starts_near_last_close)
    assert_same_rows(merged.values(), existing.values())


def test_global_model_predicts_every_holdout_close(spark, data_dir):
    result_df = evaluation.global_model_holdout(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("predicted_close"), data_dir, evaluation_sql.HOLDOUT_BASELINES
    )
    assert all(
        0 < predicted < math.inf
        for (predicted,) in collect_sorted_rows(result_df, "predicted_close")
    )


def test_global_model_is_comparable_to_baseline_without_leakage(
    spark, sample_dataset, tmp_path
):
    rows = collect_sorted_rows(
        evaluation.global_model_holdout(spark, str(sample_dataset))
    )
    model_error = statistics.median(abs(p / actual - 1) for _, _, actual, _, p in rows)
    baseline_error = statistics.median(
        abs(b / actual - 1) for _, _, actual, b, _ in rows
    )
    assert model_error <= 1.1 * baseline_error and model_error != baseline_error

    factor = F.when(F.col("trade_date") >= "2025-09-17", 1.3).otherwise(1)
    prices_df = read_table(spark, str(sample_dataset), "stock_prices")
    perturbed_df = prices_df.withColumn("close", F.col("close") * factor)
    perturbed_df.write.parquet(table_path(str(tmp_path), "stock_prices"))
    rerun_df = evaluation.global_model_holdout(spark, str(tmp_path)).drop(
        "actual_close"
    )
    assert_same_rows(
        collect_sorted_rows(rerun_df), [(*row[:2], *row[3:]) for row in rows]
    )
