"""Tests for feed text, JSON and date parsing. All malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricecast.functions import dates, feed_text, numeric
from pricecast.functions.json_text import parse_json
from pricecast.operators.watchlists import parse_symbols
from tests.support import day, make_df

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def evaluate(spark, function, inputs, data_type="string"):
    inputs = list(inputs)
    df = make_df(spark, f"place int, input {data_type}", enumerate(inputs))
    results = df.select("place", function(F.col("input"))).collect()
    return {inputs[index]: result for index, result in results}


def assert_evaluates_to(spark, function, expected, data_type="string"):
    assert evaluate(spark, function, expected, data_type) == expected


def test_normalize_symbol_trims_unicode_whitespace_and_uppercases(spark):
    expected = {
        " brk.b\t": "BRK.B",
        "\xa0^idx\N{EM SPACE}\n": "^IDX",
        "a b": "A B",
        "x.\xf6": "X.\xd6",
        feed_text.WHITE_SPACE: None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, feed_text.normalize_symbol, expected)


def test_parse_trade_date_ignores_timezone_and_rejects_invalid_dates(spark):
    valid = [
        "2024-02-29",
        "2024-02-29 23:30:00-05:00",
        "2024-02-29T00:00:00+09:00",
        "2024-02-29T16:00:00.250Z",
    ]
    invalid = [
        "2025-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-2-9",
        "03/01/2024",
        "2024-02-29 later",
        "2024-02-29T25:00:00",
        "2024-02-29\n",
        "NaT",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_evaluates_to(spark, feed_text.parse_trade_date, expected)


def test_parse_price_accepts_only_finite_decimal_numbers(spark):
    valid = {" 12.5 ": 12.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, "9.9E1": 99.0, "0": 0.0}
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "1,204.50",
        "$12.40",
        "12f",
        "0x1p3",
        "1 2",
        "-",
        "",
        None,
    ]
    long_message = "try again later; " * 200
    assert_evaluates_to(
        spark, feed_text.parse_price, valid | dict.fromkeys([*invalid, long_message])
    )


def test_parse_volume_is_exact_within_int64_range(spark):
    valid = {
        "200.0": 200,
        " -300 ": -300,
        "1.5e6": 1_500_000,
        "1200e-2": 12,
        "0e999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "10.5",
        "0.95",
        "1e-999999999",
        "1e999999999",
        "9223372036854775808",
        "1." + "0" * 60 + "1",
        "1.2M",
        "",
    ]
    assert_evaluates_to(spark, feed_text.parse_volume, valid | dict.fromkeys(invalid))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0019.eE+- ", max_size=5), min_size=100, max_size=200))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    exact = {
        text: Fraction(text) for text in texts if re.fullmatch(NUMBER_PATTERN, text)
    }
    prices = {text: float(text) for text in exact if math.isfinite(float(text))}
    volumes = {
        text: int(n)
        for text, n in exact.items()
        if n.denominator == 1 and abs(n) < 2**63
    }
    assert_evaluates_to(spark, feed_text.parse_price, dict.fromkeys(texts) | prices)
    assert_evaluates_to(spark, feed_text.parse_volume, dict.fromkeys(texts) | volumes)


def test_whole_or_null_rejects_fractional_and_out_of_range_doubles(spark):
    expected = {200.0: 200, -(2.0**63): -(2**63)} | dict.fromkeys(
        [10.5, 2.0**63, -1e30, math.inf]
    )
    assert_evaluates_to(spark, numeric.whole_or_null, expected, "double")


def test_parse_symbols_reads_json_array_or_falls_back_to_comma_split(spark):
    expected = {
        '["aaa", " AAA ", null, "", "b\\u00f6"]': ["AAA", "AAA", "B\xd6"],
        ' ["a,b", "say \\"c\\""]\n': ["A,B", 'SAY "C"'],
        '[7203, 1.10, 1e3, true, ["a", 1]]': [
            "7203",
            "1.10",
            "1E3",
            "TRUE",
            '["A", 1]',
        ],
        "aaa, bbb ,\n,": ["AAA", "BBB"],
        '"AAA"': ['"AAA"'],
        "['a', 'b']": ["['A'", "'B']"],
        '["a", "b"': ['["A"', '"B"'],
        '["a"] x': ['["A"] X'],
        '["a"]]': ['["A"]]'],
        '["a"]}': ['["A"]}'],
        '["a"],["b"]': ['["A"]', '["B"]'],
        "[ ]": [],
        "": [],
    }
    assert_evaluates_to(spark, parse_symbols, expected)


def test_parse_symbols_finds_symbol_after_deeply_nested_element(spark):
    nested_json = "[" * 50 + '1, {"A": "],"}' + "]" * 50
    expected = {
        f'[{nested_json}, "aapl", 1.50]': [nested_json, "AAPL", "1.50"],
        '[[],{},"a"]': ["[]", "{}", "A"],
    }
    assert_evaluates_to(spark, parse_symbols, expected)


def test_custom_date_format_ignores_timezone_and_rejects_invalid_dates(spark):
    def parse_us_date(text):
        return feed_text.parse_trade_date(
            feed_text.normalize_date_text(text, "MM/dd/yyyy")
        )

    valid = ["03/01/2024", "03/01/2024 23:30:00-05:00", "03/01/2024T00:00:00Z"]
    invalid = ["02/30/2024", "2024-03-01", "3/1/2024", "03/01/2024 x", "", None]
    assert_evaluates_to(
        spark, parse_us_date, dict.fromkeys(valid, day(0)) | dict.fromkeys(invalid)
    )


def test_parse_json_requires_single_well_formed_object(spark):
    valid = {'{"a": "x", "b": [1]}': ("x",), "{}": (None,), ' {"a": 5} ': ("5",)}
    invalid = [
        '{"a": "x"',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"}}',
        '[{"a": "x"}]',
        "{'a': 1}",
        "5",
    ]
    expected = valid | dict.fromkeys([*invalid, '{"a": NaN}', "null", "", None])
    assert_evaluates_to(
        spark, lambda text: parse_json(text, "struct<a:string>"), expected
    )


def test_weekday_numbers_are_consecutive_and_round_trip(spark):
    for start_offset in (0, -19_790):
        weekdays = [
            day(n)
            for n in range(start_offset, start_offset + 21)
            if day(n).weekday() < 5
        ]
        numbers = evaluate(spark, dates.weekday_number, weekdays, "date")
        assert [numbers[d] - numbers[weekdays[0]] for d in weekdays] == list(range(15))
        assert_evaluates_to(
            spark, dates.weekday_from_number, {n: d for d, n in numbers.items()}, "int"
        )


def test_timestamp_literal_preserves_time_in_daylight_saving_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    assert (
        spark.range(1).select(dates.timestamp_literal(timestamp)).first()[0]
        == timestamp
    )
