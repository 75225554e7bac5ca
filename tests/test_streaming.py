"""Tests for streaming jobs with late-arriving files, restarts and replayed micro-batches."""

import math
import os
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricecast import RunSettings, schemas
from pricecast.jobs.ingest import ingest_downloads
from pricecast.storage import Table
from pricecast.storage.specs import REJECTED_RUNS
from pricecast.streaming import StreamOptions, forecasts, monitoring, prices
from pricecast.streaming.replay import replay
from tests.support import day, make_df, open_warehouse, collect_sorted_rows

NOON = datetime(2024, 3, 10, 12, 30)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "progress"), max_files=1)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes one file to a landing directory and returns the directory."""

    def write_landing_file(schema, *rows, name="landing", modified_at=None):
        landing_dir = tmp_path / name
        landing_dir.mkdir(exist_ok=True)
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_df(spark, schema, rows).toArrow(), path)
        if modified_at:
            os.utime(path, (modified_at.timestamp(),) * 2)
        return str(landing_dir)

    return write_landing_file


def quote(batch_id, offset, close):
    fields = {"symbol": "aaa", "quote_date": str(day(offset)), "close": close}
    return {"batch_id": batch_id, "row_ord": offset, **fields}


def make_bar(load_id, offset, close, symbol="AAA"):
    fields = {"symbol": symbol, "trade_date": day(offset), "close": float(close)}
    return {"load_id": load_id, "load_ts": NOON, **fields}


def make_prediction(run_id, predicted_close):
    return run_id, "TREND", NOON, 7, '"AAA"', datetime(2024, 3, 1), predicted_close


def test_late_download_fills_gaps_without_overwriting_corrections(
    spark, warehouse, land, options
):
    landing_dir = land(schemas.QUOTE_ROWS, quote(2, 0, "20"))
    prices.start_ingest(warehouse, landing_dir, options).awaitTermination()
    land(schemas.QUOTE_ROWS, quote(1, 0, "10"), quote(1, 1, "11"), modified_at=NOON)

    reopened = open_warehouse(spark, warehouse.location)
    query = prices.start_ingest(reopened, landing_dir, options)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1]
    assert collect_sorted_rows(reopened.prices.read(), "trade_date", "close") == [
        (day(0), 20),
        (day(1), 11),
    ]


@pytest.mark.parametrize(
    ("start_job", "columns", "row", "result"),
    [
        (
            prices.start_ingest,
            schemas.QUOTE_ROWS,
            quote(1, 0, "10"),
            lambda w: w.prices.read(),
        ),
        (
            monitoring.start_load_monitor,
            schemas.STAGED_BARS,
            make_bar(1, 0, 9),
            monitoring.hourly_loads,
        ),
    ],
    ids=["ingest", "monitor"],
)
def test_micro_batch_replay_after_failure_is_idempotent(
    warehouse, land, options, monkeypatch, start_job, columns, row, result
):
    start_query = partial(start_job, warehouse, land(columns, row), options)
    original_upsert = Table.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_and_fail)
        start_query().awaitTermination()
    rows_before = collect_sorted_rows(result(warehouse))
    start_query().awaitTermination()
    assert (
        len(rows_before) == 1 and collect_sorted_rows(result(warehouse)) == rows_before
    )


def test_merge_continues_after_rejected_run(warehouse, land, options):
    for run_id, predicted_close in [(2, 20.0), (3, math.nan), (1, 10.0)]:
        landing_dir = land(
            schemas.MODEL_OUTPUT, make_prediction(run_id, predicted_close)
        )
    forecasts.start_merge(warehouse, landing_dir, options).awaitTermination()
    assert collect_sorted_rows(warehouse.forecasts.read(), "predicted_close") == [(20,)]
    assert collect_sorted_rows(warehouse.table(REJECTED_RUNS).read(), "run_id") == [
        (3,)
    ]


def test_refresh_removes_superseded_and_unfittable_forecasts(
    spark, warehouse, land, options
):
    existing_bars = [
        make_bar(0, n, 10 + n, symbol)
        for n in (0, 1)
        for symbol in ("AAA", "BBB", "CCC")
    ]
    warehouse.prices.append(make_df(spark, schemas.STAGED_BARS, existing_bars))
    settings = RunSettings("AAA,BBB,CCC", NOON, horizon=1)
    forecasts.rebuild_current_forecasts(warehouse, settings)
    landing_dir = land(
        schemas.STAGED_BARS, make_bar(1, 2, 14), make_bar(1, 1, math.inf, "BBB")
    )
    forecasts.start_refresh(
        warehouse, settings, landing_dir, options
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.table(forecasts.CURRENT_FORECASTS).read()) == [
        ("AAA", day(3), 16, day(2), 3),
        ("CCC", day(2), 12, day(1), 2),
    ]


def test_latest_bars_applies_corrections_and_ignores_older_dates(
    warehouse, land, options
):
    land(schemas.STAGED_BARS, make_bar(5, 4, 10), make_bar(5, 5, 12))
    landing_dir = land(
        schemas.STAGED_BARS,
        make_bar(9, 1, 1),
        make_bar(6, 4, 8),
        make_bar(4, 5, 99),
        make_bar(7, 6, math.nan),
    )
    prices.start_latest_bars(warehouse, landing_dir, options).awaitTermination()
    assert collect_sorted_rows(prices.latest_bars(warehouse)) == [
        ("AAA", day(5), 12, 5, 8, 0.5)
    ]
    assert warehouse.table(prices.LAST_TWO_BARS).count() == 2


def test_load_monitor_deduplicates_rows_across_restarts(warehouse, land, options):
    for rows in (
        [make_bar(1, 1, 10), make_bar(1, 2, 10)],
        [make_bar(1, 1, 10), make_bar(2, 2, 10, "BBB")],
    ):
        landing_dir = land(schemas.STAGED_BARS, *rows)
        monitoring.start_load_monitor(
            warehouse, landing_dir, options
        ).awaitTermination()
    assert collect_sorted_rows(monitoring.hourly_loads(warehouse)) == [
        (datetime(2024, 3, 10, 12), 3, 2, 2, 1, day(2))
    ]


def test_price_correction_updates_or_deletes_score(warehouse, land, options):
    predictions_dir = land(
        schemas.MODEL_OUTPUT, make_prediction(1, 12.0), name="output"
    )
    for load_id, close, expected_scores in [
        (1, 10, [(1, 2)]),
        (2, 8, [(1, 4)]),
        (3, -1, []),
    ]:
        land(schemas.MODEL_OUTPUT, make_prediction(1, 12.0), name="output")
        bars_dir = land(schemas.STAGED_BARS, make_bar(load_id, 0, close))
        monitoring.start_scoring(
            warehouse, predictions_dir, bars_dir, options
        ).awaitTermination()
        scores_df = warehouse.table(monitoring.DAILY_SCORES).read()
        assert collect_sorted_rows(scores_df, "pair_count", "mae") == expected_scores


def test_query_with_trigger_interval_stays_active(warehouse, land, tmp_path):
    options = StreamOptions(str(tmp_path / "progress"), interval="100 milliseconds")
    landing_dir = land(schemas.STAGED_BARS, make_bar(1, 0, 10))
    query = prices.start_publish(warehouse, "AAA", landing_dir, options)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(warehouse.final.read(), "source", "close") == [
            ("ACTUAL", 10)
        ]
    finally:
        query.stop()


def test_latest_download_takes_precedence_across_batch_and_streaming(
    warehouse, land, options
):
    def ingest_batch(batch_id, close):
        batch_dir = land(
            schemas.QUOTE_ROWS, quote(batch_id, 0, close), name=f"batch-{batch_id}"
        )
        ingest_downloads(warehouse, batch_dir, symbols="AAA", run_ts=NOON)

    ingest_batch(9, "99")
    landing_dir = land(schemas.QUOTE_ROWS, quote(1, 0, "11"))
    prices.start_ingest(warehouse, landing_dir, options).awaitTermination()
    ingest_batch(5, "55")
    assert collect_sorted_rows(warehouse.prices.read(), "close") == [(99,)]


@pytest.mark.parametrize(
    "table", ["stock_prices", "current_forecasts", "last_two_bars"]
)
def test_single_symbol_update_rewrites_one_bucket_and_replay_is_noop(
    warehouse, land, options, tmp_path, table
):
    symbols = list("ABCDEFGHIJKLMNOP")

    def process_and_list_files(*rows):
        landing_dir = land(schemas.STAGED_BARS, *rows)
        if table == "last_two_bars":
            query = prices.start_latest_bars(warehouse, landing_dir, options)
        else:
            query = forecasts.start_refresh(
                warehouse, RunSettings(symbols, NOON), landing_dir, options
            )
        query.awaitTermination()
        return set(tmp_path.glob(f"warehouse/*/{table}/**/*.parquet"))

    files_before = process_and_list_files(
        *(make_bar(1, n, 10 + n, symbol) for n in (0, 1) for symbol in symbols)
    )
    files_after = process_and_list_files(make_bar(2, 1, 50, "A"))
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (4, 1, 1)
    assert process_and_list_files(make_bar(2, 1, 50, "A")) == files_after


def test_refresh_advances_lookback_window_with_current_time(
    spark, warehouse, land, options
):
    existing_bars = [
        make_bar(0, n, close, "BBB") for n, close in enumerate([0, 10, 11])
    ]
    warehouse.prices.append(make_df(spark, schemas.STAGED_BARS, existing_bars))
    settings = RunSettings("AAA,BBB", NOON, lookback_days=9, horizon=1)
    forecasts.rebuild_current_forecasts(warehouse, settings)
    landing_dir = land(schemas.STAGED_BARS, make_bar(1, 2, 14))
    next_day = NOON.replace(day=11)
    query = forecasts.start_refresh(
        warehouse, settings, landing_dir, options, lambda: next_day
    )
    query.awaitTermination()
    forecasts_df = warehouse.table(forecasts.CURRENT_FORECASTS).read()
    assert collect_sorted_rows(forecasts_df) == [("BBB", day(3), 12, day(2), 2)]


def test_replay_writes_each_delivery_to_a_single_file(spark):
    delivery_files = []

    def record_delivery_files(landing_dir, _):
        df = spark.read.option("recursiveFileLookup", True).parquet(landing_dir)
        delivery_files[:] = (
            df.select("delivery", "_metadata.file_path").distinct().collect()
        )
        return SimpleNamespace(awaitTermination=lambda: None)

    replay(
        record_delivery_files,
        (spark.range(0, 400, 1, 8).selectExpr("id % 20 AS delivery"), "delivery"),
    )
    assert sorted(row.delivery for row in delivery_files) == list(range(20))
