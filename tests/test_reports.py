"""Tests for reports, using small inputs with hand-computed results."""

import math
from datetime import date, datetime, time

import pytest

from pricecast import schemas
from pricecast.forecasting import evaluation, price_panel, watchlist_runs
from pricecast.operators import bar_loads, feed_quality, price_history, publishing
from pricecast.operators.comovement import compute_watchlist_correlation
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows


def noon_timestamp(offset):
    return datetime.combine(day(offset), time(12))


def make_bar(offset, close, symbol="A", **fields):
    return {"symbol": symbol, "trade_date": day(offset), "close": close, **fields}


def make_prediction(offset, value, symbol="A", trained=0):
    return symbol, day(offset), "DRIFT", value, noon_timestamp(trained), 14, None


def test_revision_history_adds_version_when_close_reverts_to_earlier_value(spark):
    existing_df = make_df(
        spark, schemas.STOCK_PRICES, [make_bar(0, 10), make_bar(1, 99)]
    )
    closes = {1: 10, 2: 11, 3: 11, 4: math.nan, 5: 10}
    loads = [
        make_bar(0, close, load_id=n, load_ts=noon_timestamp(n))
        for n, close in closes.items()
    ]
    history = bar_loads.build_revision_history(
        existing_df, make_df(spark, schemas.STAGED_BARS, loads * 2)
    )
    assert collect_sorted_rows(history.drop("symbol", "trade_date")) == [
        (1, 10, None, noon_timestamp(2), 2),
        (2, 11, noon_timestamp(2), noon_timestamp(4), 2),
        (3, None, noon_timestamp(4), noon_timestamp(5), 1),
        (4, 10, noon_timestamp(5), None, 1),
    ]


def test_monthly_return_requires_previous_calendar_month(spark):
    rows = [
        make_bar(0, 9, open=math.nan, high=12, low=7, volume=5),
        make_bar(30, 10, open=8, high=math.inf, low=6, volume=-1),
        make_bar(31, 15),
        make_bar(61, math.nan, open=1),
        make_bar(92, 30),
    ]
    assert collect_sorted_rows(
        price_history.aggregate_monthly_bars(make_df(spark, schemas.BARS, rows))
    ) == [
        ("A", date(2024, 3, 1), 2, 8, 12, 6, 10, 4, None),
        ("A", date(2024, 4, 1), 1, None, None, None, 15, None, 0.5),
        ("A", date(2024, 6, 1), 1, None, None, None, 30, None, None),
    ]


def test_rolling_stats_require_twenty_observations(spark):
    # Closes alternate between 10 and 20, so the returns (1 and -0.5) deviate from their mean by 0.75.
    rows = [
        *(make_bar(2 * n, 10 + 10 * (n % 2)) for n in range(21)),
        make_bar(1, 0),
        make_bar(3, math.inf),
    ]
    stats = collect_sorted_rows(
        price_history.compute_rolling_stats(make_df(spark, schemas.BARS, rows))
    )
    assert [row[2:] for row in (stats[0], *stats[18:])] == [
        (None, None, None, 0),
        (-0.5, None, None, -0.5),
        (1, 15, None, 0),
        (-0.5, 15, pytest.approx(0.75 * math.sqrt(20 / 19)), -0.5),
    ]


def test_each_watchlist_uses_its_own_forecast_settings(spark):
    rows = [make_bar(0, 0), make_bar(8, 10), make_bar(9, 18), make_bar(9, 5, "SHORT")]
    members = {
        1: ["a", " A", "short"],
        2: ["a"],
        3: ["a", "short"],
        4: ["a"],
        5: ["short"],
    }
    settings = [
        (1, " 2 ", "2", '{"on_error": "abort"'),
        (2, None, "1", '{"method": "naive"}'),
        (3, None, None, '{"on_error": "abort"}'),
        (4, "0", None, None),
        (5, None, None, None),
        (6, None, None, None),
    ]
    inputs = (
        price_panel(make_df(spark, schemas.BARS, rows)),
        make_df(
            spark,
            schemas.WATCHLIST,
            [(n, symbol) for n in members for symbol in members[n]],
        ),
        make_df(spark, schemas.FORECAST_SETTINGS, settings),
        day(10),
    )
    assert collect_sorted_rows(watchlist_runs.forecast_watchlists(*inputs)) == [
        (1, "A", day(10), 26, "DRIFT"),
        (1, "A", day(11), 34, "DRIFT"),
        (2, "A", day(10), 18, "NAIVE"),
    ]
    assert collect_sorted_rows(watchlist_runs.get_watchlist_status(*inputs)) == [
        (1, "ok", 3, 1, 1, 2),
        (2, "ok", 3, 1, 0, 1),
        (3, "aborted", 4, 1, 1, 0),
        (4, "bad_settings", 0, 0, 0, 0),
        (5, "no_forecast", 1, 0, 1, 0),
        (6, "no_training_data", 0, 0, 0, 0),
    ]


def test_forecast_skill_baseline_is_last_close_before_training_date(spark):
    prices = make_df(
        spark,
        schemas.BARS,
        [make_bar(0, 8), make_bar(1, -1), make_bar(2, 10), make_bar(3, 4)],
    )
    rows = [
        make_prediction(n, value, trained=2)
        for n, value in {0: 1, 2: 9, 3: 9, 4: 9}.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            evaluation.compute_skill_by_lead(
                make_df(spark, schemas.FORECASTS, rows), prices
            )
        ),
        [("DRIFT", 2, 1, 0.1, 0.2, 1), ("DRIFT", 3, 1, 1.25, 1.0, 0)],
    )


def test_movers_are_ranked_by_absolute_expected_return_at_longest_horizon(spark):
    prices = make_df(
        spark, schemas.BARS, [make_bar(1, 8, symbol) for symbol in "ABCDE"]
    )
    rows = [
        make_prediction(3, value, symbol)
        for symbol, value in {"A": 12, "B": 4, "C": 1, "D": 9}.items()
    ]
    rows += [
        make_prediction(2, 99, "D"),
        make_prediction(4, math.inf, "A"),
        make_prediction(1, 99, "E"),
    ]
    watchlist = make_df(
        spark, schemas.WATCHLIST, [*((1, s) for s in "abcdeA"), (2, "d")]
    )
    movers = publishing.get_top_expected_movers(
        prices, make_df(spark, schemas.FORECASTS, rows), watchlist, "DRIFT"
    )
    assert collect_sorted_rows(
        movers, "list_id", "rank_no", "symbol", "expected_return"
    ) == [
        (1, 1, "C", -0.875),
        (1, 2, "A", 0.5),
        (1, 3, "B", -0.5),
        (2, 1, "D", 0.125),
    ]


def test_correlation_compares_symbol_with_rest_of_watchlist(spark):
    closes = {
        "A": [1, 2, 1, 2],
        "B": [5, 10, 5, 10],
        "OPPOSITE": [2, 1, 2, 1],
        "FLAT": [3] * 4,
    }
    rows = [
        make_bar(n, None, symbol, adj_close=close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    members = [
        (1, "a"),
        (1, "A"),
        (1, "b"),
        (1, "flat"),
        (2, "a"),
        (2, "opposite"),
        (3, "a"),
    ]
    inputs = (
        make_df(spark, schemas.BARS, rows),
        make_df(spark, schemas.WATCHLIST, members),
        day(0),
    )
    correlated = [(1, "A", 3, 1.0), (1, "B", 3, 1.0), (1, "FLAT", 3, None)]
    anticorrelated = [(2, "A", 3, -1.0), (2, "OPPOSITE", 3, -1.0)]
    assert_same_rows(
        collect_sorted_rows(compute_watchlist_correlation(*inputs)),
        correlated + anticorrelated,
    )


def test_feed_reports_list_missing_symbols_and_load_counts_per_run(spark):
    raw_quotes = [
        (1, "a", 0, "1"),
        (1, "a", 1, "1"),
        (1, "b", 9, "1"),
        (2, "a", 1, "2"),
        (2, "b", 1, ""),
    ]
    rows = [
        {
            "batch_id": batch_id,
            "row_ord": n,
            "symbol": symbol,
            "quote_date": str(day(offset)),
            "close": close,
        }
        for n, (batch_id, symbol, offset, close) in enumerate(raw_quotes)
    ]
    quotes = make_df(spark, schemas.QUOTE_ROWS, rows)
    requested_symbols = {1: "a,b", 2: "a,b,c", 3: "a"}
    runs = make_df(
        spark,
        schemas.FETCH_RUNS,
        [(n, noon_timestamp(9), text, None) for n, text in requested_symbols.items()],
    )
    existing_df = make_df(spark, schemas.BARS, [make_bar(0, 5)])
    assert collect_sorted_rows(feed_quality.missing_symbols(quotes, runs)) == [
        (1, "B", 1, "unusable"),
        (2, "B", 1, "unusable"),
        (2, "C", 0, "not_returned"),
        (3, "A", 0, "empty_download"),
    ]
    assert collect_sorted_rows(
        feed_quality.load_summary(quotes, runs, existing_df)
    ) == [
        (1, "loaded", 3, 2, 1, 2),
        (2, "loaded", 2, 1, 0, 2),
        (3, "skipped", 0, 0, 0, 2),
    ]
