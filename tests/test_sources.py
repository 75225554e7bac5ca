"""Tests for quote file ingestion and exports. All malformed lines are synthetic test data."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pricecast import schemas
from pricecast.sources.exports import EXPORT_COLUMNS, export_bars, read_export
from pricecast.sources.quote_files import write_landing_files, read_quote_files
from tests.support import day, make_df, collect_sorted_rows

HEADER = ",".join(schemas.QUOTE_FIELDS)


def read_file(spark, base_dir, file_name, lines):
    (base_dir / "landed").mkdir()
    (base_dir / "landed" / file_name).write_text("\n".join(lines))
    quarantine_path = str(base_dir / "quarantine")
    # Read twice to simulate a retry, which must not duplicate quarantined lines.
    for _ in range(2):
        quotes_df = read_quote_files(
            spark, str(base_dir / "landed"), file_name.split(".")[-1], quarantine_path
        )
    return quotes_df, spark.read.parquet(quarantine_path)


def test_quarantines_csv_lines_with_wrong_field_count(spark, tmp_path):
    file_name = "quotes 1+2.csv"
    malformed = [
        "   ",
        "," * 21_000,
        "LONG,2024-03-01,1,1,1,1,1,1,1",
        "SHORT,2024-03-01,1",
    ]
    lines = [HEADER, 'AAA,2024-03-01,"1,204.50",,,2,,', "", *malformed, '"B""B",,,,,,,']
    quotes_df, quarantined_df = read_file(spark, tmp_path, file_name, lines)
    assert collect_sorted_rows(quotes_df, "file_name", "symbol", "open") == [
        (file_name, "AAA", "1,204.50"),
        (file_name, 'B"B', None),
    ]
    assert quotes_df.count() == 2
    assert collect_sorted_rows(quarantined_df) == [
        (file_name, line) for line in malformed
    ]


def test_quarantines_json_lines_that_are_not_a_single_object(spark, tmp_path):
    malformed = [
        '[{"symbol": "LIST"}]',
        '{"symbol": "CUT"',
        '{"symbol": "ONE"}{"symbol": "TWO"}',
    ]
    lines = [
        '{"symbol": "AAA", "close": 2.5, "note": {}}',
        "",
        *malformed,
        '{"close": "3"}',
    ]
    quotes_df, quarantined_df = read_file(spark, tmp_path, "quotes.jsonl", lines)
    assert collect_sorted_rows(quotes_df, "symbol", "close") == [
        (None, "3"),
        ("AAA", "2.5"),
    ]
    assert collect_sorted_rows(quarantined_df, "malformed_line") == [
        (line,) for line in malformed
    ]


def test_quoted_and_unquoted_json_numbers_parse_identically(spark, tmp_path):
    numbers = ["-1.50e+3", "10000000000000000.5", "9007199254740993.0"]
    malformed = ['{"close": 01}', '{"close": 1.}', "{1: 2}"]
    lines = [f'{{"symbol": "A\\" 1,", "open": "{n}", "volume": {n} }}' for n in numbers]
    quotes_df, quarantined_df = read_file(
        spark, tmp_path, "quotes.jsonl", lines + malformed
    )
    assert collect_sorted_rows(quotes_df, "symbol", "open", "volume") == [
        ('A" 1,', n, n) for n in numbers
    ]
    assert collect_sorted_rows(quarantined_df, "malformed_line") == [
        (line,) for line in malformed
    ]


@pytest.mark.parametrize(
    "name", ["a/b=c.csv", "\u682a" * 300 + ".csv"], ids=["odd", "long"]
)
def test_large_landing_file_is_split_and_preserves_line_order(spark, tmp_path, name):
    closes = [str(n) for n in range(40)]
    lines = [HEADER, *(f"AAA,2024-03-01,,,,{close},," for close in closes)]
    rows = [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
    archive_df = make_df(
        spark, schemas.LANDED_LINES, [*reversed(rows), ("other.jsonl", 1, "{}")]
    )
    write_landing_files(archive_df, str(tmp_path / "landed"), "csv", lines_per_part=3)

    quotes_df = read_quote_files(
        spark, str(tmp_path / "landed"), "csv", str(tmp_path / "bad")
    )
    assert len(list((tmp_path / "landed").rglob("part-*.txt"))) > 10
    assert [row.close for row in quotes_df.orderBy("row_ord").collect()] == closes
    assert collect_sorted_rows(quotes_df.select("file_name").distinct()) == [(name,)]


def test_export_is_globally_sorted_across_part_files(spark, tmp_path, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    symbols = ("^I", "A", "A-B", "A.B", "\xd6")
    keys = sorted((symbol, day(n)) for symbol in symbols for n in range(30))
    rows = [
        {"symbol": symbol, "trade_date": d, "close": math.nan} for symbol, d in keys
    ]
    bars_df = make_df(
        spark, schemas.STOCK_PRICES, random.Random(1).sample(rows, len(rows))
    )
    export_dir = tmp_path / "export"
    export_bars(bars_df, str(export_dir))

    tables = [pq.read_table(path) for path in sorted(export_dir.glob("part-*"))]
    exported_rows = [row for table in tables for row in table.to_pylist()]
    assert len(tables) > 1 and tuple(exported_rows[0]) == EXPORT_COLUMNS
    assert [(row["symbol"], row["trade_date"]) for row in exported_rows] == keys
    assert collect_sorted_rows(
        read_export(spark, str(export_dir)), "row_no", "symbol", "trade_date", "close"
    ) == [(row_no, *key, None) for row_no, key in enumerate(keys, 1)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_bars(bars_df, str(export_dir))
