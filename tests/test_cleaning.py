"""Tests for reshaping and cleaning quotes. All malformed quotes are synthetic test data."""

import math
from datetime import datetime

from pricecast import schemas
from pricecast.operators import cleaning, wide
from pricecast.operators.watchlists import (
    MAX_FILTER_SYMBOLS,
    build_fetch_requests,
    filter_watched_symbols,
)
from tests.support import day, make_df, collect_sorted_rows

PASSTHROUGH_COLUMNS = ["batch_id", "row_ord", "quote_date"]


def quote(row_ord, symbol="AAA", offset=0, close="1", batch_id=1, **fields):
    key_fields = {"batch_id": batch_id, "row_ord": row_ord, "symbol": symbol}
    return {**key_fields, "quote_date": str(day(offset)), "close": close, **fields}


def quotes(spark, *rows):
    return make_df(spark, schemas.QUOTE_ROWS, rows)


def test_dirty_wide_table_is_unpivoted_and_cleaned(spark):
    columns = [
        "AAA_Open",
        "AAA_Close",
        "AAA_Adj Close",
        "AAA_Volume",
        "BRK.B_Close",
        "BRK.B_Volume",
    ]
    wide_df = make_df(
        spark,
        {
            "batch_id": "int",
            "row_ord": "int",
            **dict.fromkeys(["quote_date", *columns], "string"),
        },
        [
            (1, 0, "2024-03-01", "10", "10.5", "10.4", "100", "400", "7"),
            (1, 1, "2024-03-04 23:30:00-05:00", "x", "11", None, "200.0", None, "8"),
            (1, 2, "not a date", "1", "1", "1", "1", "1", "1"),
            (1, 3, "2024-03-05", "11", "bad", "11.1", "300", "402", "n/a"),
            (1, 4, "2024-03-05", "12", "12.5", "12.4", "400", "403", "9"),
            (1, 5, "2024-03-06", "13", "NaN", "13", "500", "404", "10"),
        ],
    )
    bars_df = cleaning.clean_bars(
        wide.wide_to_long(
            wide_df, [" aaa ", "BRK.B", "ZZZ", "AAA"], PASSTHROUGH_COLUMNS
        )
    )
    assert collect_sorted_rows(
        bars_df, "symbol", "trade_date", "open", "close", "adj_close", "volume"
    ) == [
        ("AAA", day(0), 10.0, 10.5, 10.4, 100),
        ("AAA", day(3), None, 11.0, None, 200),
        ("AAA", day(4), 12.0, 12.5, 12.4, 400),
        ("BRK.B", day(0), None, 400.0, 400.0, 7),
        ("BRK.B", day(4), None, 402.0, 402.0, None),
        ("BRK.B", day(5), None, 404.0, 404.0, 10),
    ]
    assert (
        cleaning.clean_bars(
            wide.wide_to_long(wide_df, [" "], PASSTHROUGH_COLUMNS)
        ).collect()
        == []
    )


def test_prefixed_columns_take_precedence_over_unprefixed():
    columns = ["Close", "AAA_Close", "Adj Close", "AAA_Adj_Close", "Volume"]
    assert wide.resolve_columns(columns, "AAA") == {
        "close": "AAA_Close",
        "adj_close": "Adj Close",
        "volume": "Volume",
    }


def test_nested_symbols_are_inferred_from_schema_and_nan_is_treated_as_null(spark):
    nested_df = make_df(
        spark,
        "batch_id int, row_ord int, quote_date date, "
        "aaa struct<close:double,adj_close:double,volume:double>, `b.b` struct<close:double>",
        [
            (1, 0, day(0), {"close": 5.0, "adj_close": math.nan, "volume": 10.5}, None),
            (1, 1, day(1), {"close": math.nan}, {"close": 7.0}),
        ],
    )
    bars_df = cleaning.clean_bars(
        wide.wide_to_long(
            nested_df, wide.get_nested_symbols(nested_df), PASSTHROUGH_COLUMNS
        )
    )
    assert collect_sorted_rows(
        bars_df, "symbol", "trade_date", "close", "adj_close", "volume"
    ) == [
        ("AAA", day(0), 5.0, 5.0, None),
        ("B.B", day(1), 7.0, 7.0, None),
    ]


def test_adj_close_is_filled_only_if_all_null_for_batch_and_symbol(spark):
    raw_df = quotes(
        spark,
        quote(0, "NONE"),
        quote(1, "NONE", quote_date="junk", adj_close="9"),
        quote(2, "UNREADABLE", adj_close="n/a"),
        quote(3, "DROPPED"),
        quote(4, "DROPPED", offset=1, close=None, adj_close="9"),
        quote(0, "DROPPED", batch_id=2),
    )
    assert collect_sorted_rows(
        cleaning.clean_bars(raw_df), "batch_id", "symbol", "adj_close"
    ) == [
        (1, "DROPPED", None),
        (1, "NONE", 1.0),
        (1, "UNREADABLE", None),
        (2, "DROPPED", 1.0),
    ]


def test_requests_filter_symbols_and_dates_before_adj_close_is_filled(spark):
    runs_df = make_df(
        spark, schemas.FETCH_RUNS, [(1, datetime(2024, 3, 4, 23), "aaa", 2)]
    )
    raw_df = quotes(
        spark,
        *(quote(n, offset=n) for n in (1, 2)),
        *(quote(n, offset=n, adj_close="9") for n in (0, 3)),
        quote(4, "BBB", offset=1),
        quote(0, offset=1, batch_id=2),
    )
    bars_df = cleaning.get_latest_bars(raw_df, build_fetch_requests(runs_df))
    assert collect_sorted_rows(
        bars_df, "batch_id", "symbol", "trade_date", "adj_close"
    ) == [
        (1, "AAA", day(1), 1.0),
        (1, "AAA", day(2), 1.0),
    ]


def test_every_distinct_quote_is_either_accepted_or_rejected(spark):
    rows = [
        quote(0, close="bad"),
        quote(1, " aaa", close="2"),
        quote(2, close="3"),
        quote(3, close=None),
        quote(4, "\t", quote_date=None),
        quote(5, quote_date="2024-02-30", close=None),
    ]
    raw_df = quotes(spark, *reversed(rows), *rows).repartition(5)
    assert collect_sorted_rows(cleaning.clean_bars(raw_df), "close") == [(2.0,)]
    assert collect_sorted_rows(
        cleaning.rejected_quotes(raw_df), "row_ord", "reason"
    ) == [
        (0, "bad_close"),
        (2, "duplicate"),
        (3, "no_close"),
        (4, "no_symbol"),
        (5, "bad_date"),
    ]


def test_empty_input_returns_empty_bars_with_expected_schema(spark):
    bars_df = cleaning.clean_bars(quotes(spark))
    assert bars_df.collect() == []
    assert dict(bars_df.dtypes) == {"batch_id": "bigint", **schemas.BARS}


def test_symbol_filter_accepts_string_list_or_dataframe(spark):
    df = make_df(spark, "symbol string", [("AAA",), ("BBB",), ("CCC",)])
    short_list = ["aaa", " AAA", "bbb\xa0", ""]
    symbols_df = make_df(
        spark, "symbol string", [(symbol,) for symbol in [*short_list, None]]
    )
    long_list = [*short_list, *map(str, range(MAX_FILTER_SYMBOLS))]
    for symbols in (
        '["aaa", "AAA", "bbb"]',
        ",".join(short_list),
        short_list,
        long_list,
        symbols_df,
    ):
        assert collect_sorted_rows(filter_watched_symbols(df, symbols)) == [
            ("AAA",),
            ("BBB",),
        ]
    assert collect_sorted_rows(filter_watched_symbols(df, [])) == []


def test_frames_to_long_prefers_prefixed_columns_and_falls_back_to_unprefixed(spark):
    header = [
        ("", "Close"),
        ("B", "Close"),
        (None, "B_Close"),
        ("C", "Adj_Close"),
        (None, "Open"),
    ]
    row = (
        1,
        datetime(2024, 3, 9),
        ["a", " b", "B", None, "C"],
        header,
        [("day", list("01234"))],
    )
    long_df = wide.frames_to_long(make_df(spark, schemas.QUOTE_FRAMES, [row]))
    assert collect_sorted_rows(long_df, "symbol", "open", "close", "adj_close") == [
        ("A", "4", "0", None),
        ("B", "4", "1", None),
        ("C", "4", "0", "3"),
    ]
