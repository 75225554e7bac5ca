"""Tests for holidays, trading gaps, stock splits and refetch plans against hand-computed results."""

from datetime import datetime, time

from pricecast import RunSettings, schemas
from pricecast.operators import price_history, refetching
from tests.support import day, make_df, collect_sorted_rows

WEEKDAYS = [n for n in range(28) if day(n).weekday() < 5]
HOLIDAY = 5


def make_weekday_bars_df(spark, **missing_days_by_symbol):
    """Build weekday bars, skipping the holiday and each symbol's missing days, plus one holiday bar for A."""
    rows = [
        {"symbol": symbol, "trade_date": day(n), "close": 1.0}
        for symbol, missing_days in missing_days_by_symbol.items()
        for n in WEEKDAYS
        if n not in (HOLIDAY, *missing_days)
    ]
    holiday_bar = {"symbol": "A", "trade_date": day(HOLIDAY), "close": 1.0}
    return make_df(spark, schemas.BARS, [*rows, holiday_bar])


def test_day_with_few_traded_symbols_is_holiday_not_gap(spark):
    prices = make_weekday_bars_df(spark, A=[], B=[], C=[4, 6, 7, 10])
    holidays_df = price_history.build_market_calendar(prices).filter(
        "NOT is_market_day"
    )
    assert collect_sorted_rows(holidays_df, "trade_date", "traded", "live") == [
        (day(HOLIDAY), 1, 3)
    ]
    assert collect_sorted_rows(price_history.find_trading_gaps(prices)) == [
        ("C", day(4), day(10), 4)
    ]


def test_fetch_plan_covers_gaps_and_latest_days_with_disjoint_ranges(spark):
    prices = make_weekday_bars_df(
        spark, A=[], B=[], C=[3, 18, 19, 20, 25, 26, 27], UNWATCHED=[10]
    )
    settings = RunSettings(
        "a, c, new", datetime.combine(day(28), time(6)), lookback_days=40
    )
    assert collect_sorted_rows(
        refetching.fetch_plan(prices, settings, 6, holidays=[day(HOLIDAY)])
    ) == [
        ("A", day(-12), day(0), "head"),
        ("A", day(22), day(28), "latest"),
        ("C", day(-12), day(0), "head"),
        ("C", day(1), day(4), "gap"),
        ("C", day(18), day(19), "gap"),
        ("C", day(19), day(28), "latest"),
        ("NEW", day(-12), day(28), "no_bars"),
    ]


def test_fetch_plan_backfills_short_history_and_feed_wide_outage(spark):
    days_by_symbol = {"A": [0, 3, 25, 26, 27], "NEW": [27]}
    rows = [
        (symbol, day(n), 1.0) for symbol, days in days_by_symbol.items() for n in days
    ]
    prices = make_df(spark, "symbol string, trade_date date, close double", rows)
    settings = RunSettings(
        "a, new", datetime.combine(day(28), time(6)), lookback_days=28
    )
    assert collect_sorted_rows(
        refetching.fetch_plan(prices, settings, overlap_days=2)
    ) == [
        ("A", day(4), day(25), "gap"),
        ("A", day(26), day(28), "latest"),
        ("NEW", day(0), day(26), "head"),
        ("NEW", day(26), day(28), "latest"),
    ]


def test_correction_age_uses_fetch_run_date(spark):
    closes = {1: "10", 2: "10.0", 3: None, 4: "11"}
    quotes = [
        {
            "batch_id": n,
            "row_ord": 0,
            "symbol": "A",
            "quote_date": str(day(0)),
            "close": close,
        }
        for n, close in closes.items()
    ]
    runs = [(n, datetime.combine(day(n), time(23)), "A", None) for n in closes]
    correction_ages = refetching.summarize_corrections_by_age(
        make_df(spark, schemas.QUOTE_ROWS, quotes * 2),
        make_df(spark, schemas.FETCH_RUNS, runs),
    )
    assert collect_sorted_rows(correction_ages) == [(2, 1, 0, 0), (4, 1, 1, 1)]


def test_adjust_for_splits_corrects_splits_and_bad_ticks_but_not_dividends(spark):
    history = [
        (100, 49),
        (None, 49),
        (96, None),
        (100, 50),
        (50, 50),
        (6400, 50),
        (52, 52),
    ]
    rows = [
        {"symbol": "A", "trade_date": day(n), "close": close, "adj_close": adj_close}
        for n, (close, adj_close) in enumerate(history)
    ]
    adjusted_df = price_history.adjust_for_splits(make_df(spark, schemas.BARS, rows))
    closes = [
        close for _, close in collect_sorted_rows(adjusted_df, "trade_date", "close")
    ]
    assert closes == [50, None, 48, 50, 50, 50, 52]
