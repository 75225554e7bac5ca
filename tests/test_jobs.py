"""Tests for batch jobs, covering multi-day runs, validation and failure recovery."""

import math
from dataclasses import replace
from datetime import datetime, time

import pytest
from pyspark.sql import functions as F

from pricecast import RunSettings, schemas
from pricecast.forecasting import fit, predict
from pricecast.functions.dates import date_literal
from pricecast.jobs import forecast, ingest, maintenance, publish, workflows
from pricecast.operators.constraints import ConstraintError
from pricecast.storage import Table
from pricecast.storage.specs import (
    CORE_TABLES,
    FINAL,
    FORECASTS,
    PRICES,
    REJECTED_QUOTES,
    REJECTED_RUNS,
    build_series_model_spec,
)
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    open_warehouse,
    collect_sorted_rows,
)


def morning_timestamp(offset):
    return datetime.combine(day(offset), time(6))


def make_settings(offset, **overrides):
    return replace(
        RunSettings("aaa, bbb", morning_timestamp(offset), lookback_days=30, horizon=2),
        **overrides,
    )


def make_prices_df(spark, **closes_by_symbol):
    rows = [
        {"symbol": symbol, "trade_date": day(offset), "close": float(close)}
        for symbol, closes in closes_by_symbol.items()
        for offset, close in closes.items()
    ]
    return make_df(spark, schemas.STOCK_PRICES, rows)


def write_landing_batch(spark, landing_dir, batch_id, closes):
    rows = [
        {
            "batch_id": batch_id,
            "row_ord": n,
            "symbol": "aaa",
            "quote_date": str(day(n)),
            "close": close,
        }
        for n, close in closes.items()
    ]
    make_df(spark, schemas.QUOTE_ROWS, rows).write.mode("append").parquet(
        str(landing_dir)
    )
    return str(landing_dir)


def collect_core_table_rows(warehouse):
    return [collect_sorted_rows(warehouse.table(spec).read()) for spec in CORE_TABLES]


def test_consecutive_daily_runs_retain_past_forecasts_alongside_actuals(
    spark, warehouse, tmp_path
):
    first_path = write_landing_batch(spark, tmp_path / "first", 1, {0: "10", 1: "11"})
    second_path = write_landing_batch(
        spark, tmp_path / "second", 2, {1: "12", 2: "14", 3: "99"}
    )
    workflows.run_day(warehouse, make_settings(2), first_path)
    reports = workflows.run_day(warehouse, make_settings(3), second_path)

    assert [(r.job, r.status, r.rows, r.table_rows) for r in reports] == [
        ("set_up", "done", 0, None),
        ("ingest", "done", 2, 3),
        ("forecast", "done", 2, None),
        ("publish", "done", 6, 6),
    ]
    assert collect_sorted_rows(
        warehouse.prices.read(), "trade_date", "close", "load_ts"
    ) == [
        (day(0), 10, morning_timestamp(2)),
        (day(1), 12, morning_timestamp(3)),
        (day(2), 14, morning_timestamp(3)),
    ]
    assert collect_sorted_rows(warehouse.forecasts.read()) == [
        ("AAA", day(2), "DRIFT", 12, morning_timestamp(2), 2, morning_timestamp(2)),
        ("AAA", day(3), "DRIFT", 16, morning_timestamp(3), 2, morning_timestamp(3)),
        ("AAA", day(4), "DRIFT", 18, morning_timestamp(3), 2, morning_timestamp(3)),
    ]
    day_two_df = warehouse.final.read().filter(F.col("ts") == date_literal(day(2)))
    assert collect_sorted_rows(day_two_df, "source", "close") == [
        ("ACTUAL", 14),
        ("FORECAST", 12),
    ]


def test_rerun_after_post_ingest_interruption_matches_uninterrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_path = write_landing_batch(
        spark, tmp_path / "downloads", 1, {0: "10", 1: "11"}
    )
    workflows.run_day(warehouse, make_settings(2), landing_path)

    def raise_interrupted(*_):
        raise InterruptedError

    location = str(tmp_path / "stopped")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflows, "refresh_forecasts", raise_interrupted)
        workflows.run_day(
            open_warehouse(spark, location), make_settings(2), landing_path
        )
    resumed_warehouse = open_warehouse(spark, location)
    workflows.run_day(resumed_warehouse, make_settings(2), landing_path)
    assert collect_core_table_rows(resumed_warehouse) == collect_core_table_rows(
        warehouse
    )


def test_ingest_skips_batch_without_valid_bars_and_quarantine_is_idempotent(
    spark, warehouse, tmp_path
):
    warehouse.prices.append(make_prices_df(spark, AAA={0: 10}))
    # Synthetic invalid close prices.
    landing_path = write_landing_batch(
        spark, tmp_path / "downloads", 1, {0: "n/a", 1: None}
    )
    report = ingest.ingest_downloads(
        warehouse, landing_path, symbols=["AAA"], run_ts=morning_timestamp(2)
    )
    assert (report.status, report.rows, report.table_rows) == ("skipped", 0, 1)
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [(10,)]

    for _ in range(2):
        ingest.quarantine_quotes(warehouse, spark.read.parquet(landing_path))
    rejected_df = warehouse.table(REJECTED_QUOTES).read()
    assert collect_sorted_rows(rejected_df.drop("reason")) == collect_sorted_rows(
        spark.read.parquet(landing_path)
    )


def test_skipped_or_aborted_forecast_writes_nothing(spark, warehouse):
    workflows.forecast_and_publish(
        warehouse, make_settings(2), make_prices_df(spark, AAA={0: 1, 1: 2})
    )
    before = collect_core_table_rows(warehouse), collect_sorted_rows(
        forecast.load_model(warehouse, "prices")
    )

    for prices, reason in [
        (make_prices_df(spark, ZZZ={0: 1, 1: 2}), "no training rows"),
        (make_prices_df(spark, AAA={-28: 1, 2: 2}), "no series can be fitted"),
    ]:
        reports = workflows.forecast_and_publish(warehouse, make_settings(3), prices)
        assert [report.status for report in reports] == ["skipped", "skipped"]
        assert reports[0].note == reason
        assert workflows.preview_final(
            prices, warehouse.forecasts.read(), make_settings(3)
        ).isEmpty()
    prices_with_inf = make_prices_df(spark, AAA={0: 1, 2: 5}, BBB={0: 1, 1: math.inf})
    with pytest.raises(forecast.BadSeriesError, match="not_finite"):
        workflows.forecast_and_publish(
            warehouse, make_settings(3, on_error="abort"), prices_with_inf
        )
    with pytest.raises(Exception, match="cannot be fitted"):
        abort_settings = make_settings(3, on_error="abort")
        workflows.preview_final(
            prices_with_inf, warehouse.forecasts.read(), abort_settings
        ).collect()
    assert (
        collect_core_table_rows(warehouse),
        collect_sorted_rows(forecast.load_model(warehouse, "prices")),
    ) == before

    report = forecast.refresh_forecasts(warehouse, prices_with_inf, make_settings(3))
    assert report.rows == 2 and "not_finite" in report.note


def test_training_window_has_inclusive_start_and_no_upper_bound(spark):
    prices = make_prices_df(spark, AAA={-31: 1, -30: 2, 0: math.nan, 5: 3})
    panel = forecast.training_panel(prices, make_settings(0))
    assert collect_sorted_rows(panel, "ts") == [(day(-30),), (day(5),)]


def test_saved_model_overwrites_previous_and_predicts_after_reload(spark, warehouse):
    prices = make_prices_df(spark, OLD={-90: 1, -80: 2}, AAA={-90: 0, 0: 10, 1: 12})
    forecast.train_model(
        warehouse, "daily", prices, "naive", None, morning_timestamp(2)
    )
    forecast.train_model(warehouse, "daily", prices, "drift", 30, morning_timestamp(2))
    model = forecast.load_model(open_warehouse(spark, warehouse.location), "daily")
    assert collect_sorted_rows(model, "series", "model_name", "lookback_days") == [
        ("AAA", "DRIFT", 30)
    ]
    assert collect_sorted_rows(predict(model, 2), "ts", "forecast") == [
        (day(2), 14),
        (day(3), 16),
    ]


def test_saved_model_preserves_series_key_type_and_weekly_seasonality(spark, warehouse):
    points = [(7, day(n), float(n + n % 7)) for n in range(21)]
    model = fit(
        make_df(spark, "series bigint, ts date, value double", points), "weekly"
    )
    forecast.save_model(warehouse, "shops", model, None, morning_timestamp(21))
    predictions = predict(forecast.load_model(warehouse, "shops", "bigint"), 2)
    expected = [(7, day(21), 21), (7, day(22), 23)]
    assert_same_rows(
        collect_sorted_rows(predictions, "series", "ts", "forecast"), expected
    )


def test_loading_unknown_model_raises_lookup_error(warehouse):
    for loader in (forecast.load_model, forecast.load_weights):
        with pytest.raises(LookupError, match="misspelt"):
            loader(warehouse, "misspelt")


def test_alternate_target_forecasts_coexist_with_close_forecasts(spark, warehouse):
    prices = make_prices_df(spark, AAA={0: 10, 1: 12}).withColumn(
        "adj_close", F.col("close") / 2
    )
    for target in ("close", "adj_close"):
        forecast.refresh_forecasts(
            warehouse, prices, make_settings(2, horizon=1, target=target)
        )
    assert collect_sorted_rows(
        warehouse.forecasts.read(), "model_name", "predicted_close"
    ) == [
        ("DRIFT", 14),
        ("DRIFT_ADJ_CLOSE", 7),
    ]
    assert collect_sorted_rows(forecast.load_model(warehouse, "prices"), "target") == [
        ("adj_close",)
    ]
    with pytest.raises(ValueError, match="target must be"):
        make_settings(2, target="symbol")


def test_stock_split_restates_full_history_idempotently(spark, warehouse):
    existing_df = make_prices_df(spark, AAA={-400: 8, 0: 10, 1: 10, 2: 10}, BBB={0: 10})
    warehouse.prices.append(existing_df.withColumn("adj_close", F.col("close")))
    loads = [(1, "AAA", 0, 9), (2, "AAA", 0, 5), (2, "AAA", 1, 5), (2, "AAA", 2, 500)]
    loads += [(3, "AAA", 9, 1), (3, "BBB", 0, 10.01)]
    rows = [
        {
            "load_id": load_id,
            "symbol": symbol,
            "trade_date": day(n),
            "close": 10.0,
            "adj_close": adj_close,
        }
        for load_id, symbol, n, adj_close in loads
    ]
    staged_df = make_df(spark, schemas.STAGED_BARS, rows)
    reports = [
        maintenance.restate_adjusted(warehouse, staged_df, morning_timestamp(n))
        for n in (5, 6)
    ]
    assert [report.status for report in reports] == ["done", "skipped"]
    assert collect_sorted_rows(
        warehouse.prices.read(), "symbol", "adj_close", "load_ts"
    ) == [
        *(("AAA", adj_close, morning_timestamp(5)) for adj_close in (4, 5, 5, 5)),
        ("BBB", 10, None),
    ]


def test_overlapping_backfills_match_daily_runs(spark, warehouse, tmp_path):
    prices = make_prices_df(
        spark, AAA={0: 10, 1: 13, 2: 11, 4: 19}, BBB={0: math.inf, 1: 5, 3: 7}
    )
    daily_warehouse = open_warehouse(spark, str(tmp_path / "daily"))
    for offset in range(2, 6):
        prior_prices = prices.filter(F.col("trade_date") < date_literal(day(offset)))
        forecast.refresh_forecasts(
            daily_warehouse, prior_prices, make_settings(offset, lookback_days=3)
        )

    for end_offset in (3, 5, 3):
        forecast.backfill_forecasts(
            warehouse, prices, make_settings(end_offset, lookback_days=3), day(2)
        )
    assert collect_sorted_rows(warehouse.forecasts.read()) == collect_sorted_rows(
        daily_warehouse.forecasts.read()
    )


def test_invalid_model_run_is_fully_rejected_and_recorded(spark, warehouse):
    def make_row(run_id, offset, value):
        return (
            run_id,
            "TREND",
            morning_timestamp(run_id),
            2,
            '"AAA"',
            morning_timestamp(offset),
            value,
        )

    rows = [
        make_row(1, 5, 20.0),
        make_row(1, 5, 20.0),
        make_row(1, 6, 21.0),
        make_row(2, 6, 30.0),
        make_row(2, 7, None),
    ]
    report = forecast.merge_model_runs(
        warehouse, make_df(spark, schemas.MODEL_OUTPUT, rows)
    )
    assert report.note == "1 runs rejected"
    assert collect_sorted_rows(
        warehouse.forecasts.read(), "symbol", "ts", "predicted_close"
    ) == [
        ("AAA", day(5), 20),
        ("AAA", day(6), 21),
    ]
    assert collect_sorted_rows(
        warehouse.table(REJECTED_RUNS).read(), "run_id", "bad_forecasts"
    ) == [(2, 1)]


def test_publish_drops_unwatched_symbols_and_rejects_duplicate_keys_across_models(
    spark, warehouse
):
    prices = make_prices_df(spark, AAA={0: 1, 1: 2}, BBB={0: 3, 1: 4})
    for method in ("naive", "drift"):
        workflows.forecast_and_publish(
            warehouse, make_settings(2, method=method), prices
        )
    forecasts = warehouse.forecasts.read()
    preview = workflows.preview_final(prices, forecasts, make_settings(2))
    assert collect_sorted_rows(preview) == collect_sorted_rows(warehouse.final.read())

    publish.publish_final(
        warehouse, prices, forecasts, ["BBB"], "DRIFT", morning_timestamp(3)
    )
    before = collect_sorted_rows(warehouse.final.read())
    assert {row[0] for row in before} == {"BBB"} and forecasts.count() == 8
    with pytest.raises(ConstraintError, match="2 colliding keys"):
        publish.publish_final(
            warehouse, prices, forecasts, ["BBB"], None, morning_timestamp(4)
        )
    assert collect_sorted_rows(warehouse.final.read()) == before


def test_run_settings_validates_values_and_converts_run_ts_to_utc():
    for overrides in (
        {"horizon": 0},
        {"horizon": 100_000},
        {"lookback_days": 0},
        {"on_error": "x"},
    ):
        with pytest.raises(ValueError):
            RunSettings(**overrides)
    new_york_ts = datetime.fromisoformat("2024-03-01T23:30-05:00")
    assert RunSettings(run_ts=new_york_ts).run_ts == datetime(2024, 3, 2, 4, 30)


def _run_merge(spark, warehouse, prices):
    row = 9, "DRIFT", morning_timestamp(3), 2, "AAA", morning_timestamp(2), 50.0
    forecast.merge_model_runs(warehouse, make_df(spark, schemas.MODEL_OUTPUT, [row]))


def _publish(spark, warehouse, prices):
    publish.publish_final(warehouse, prices, warehouse.forecasts.read(), "AAA", "DRIFT")


def _run_refresh(spark, warehouse, prices):
    forecast.refresh_forecasts(warehouse, prices, make_settings(3))


def _run_workflow(spark, warehouse, prices):
    workflows.forecast_and_publish(warehouse, make_settings(3), prices)


def _run_withdrawal(spark, warehouse, prices):
    maintenance.withdraw_bars(warehouse, prices.limit(1))


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (_run_merge, FORECASTS),
        (_publish, FINAL),
        (_run_refresh, FORECASTS),
        (_run_refresh, build_series_model_spec("prices", "string")),
        (_run_workflow, FINAL),
        (_run_withdrawal, PRICES),
    ],
)
def test_task_failure_in_final_write_leaves_table_unchanged_even_after_recovery(
    spark, warehouse, tmp_path, monkeypatch, job, spec
):
    warehouse.prices.append(make_prices_df(spark, AAA={0: 1, 1: 2}))
    workflows.forecast_and_publish(warehouse, make_settings(2))
    table = warehouse.table(spec)
    original_insert = Table._insert
    before = collect_sorted_rows(table.read())

    def insert_and_fail(df, overwrite):
        original_insert(
            table, df.filter(F.raise_error("lost a disk").isNull()), overwrite
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost a disk"):
        patch.setattr(table, "_insert", insert_and_fail)
        job(spark, warehouse, make_prices_df(spark, AAA={0: 7, 1: 9}))
    assert collect_sorted_rows(table.read()) == before and not list(
        tmp_path.rglob("*.staging")
    )
    table.recover()
    assert collect_sorted_rows(table.read()) == before
