"""Load quotes and bars into the price table."""

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import schemas
from pricecast.functions.dates import timestamp_literal
from pricecast.functions.feed_text import normalize_date_text
from pricecast.jobs.report import JobReport
from pricecast.operators import cleaning
from pricecast.operators.bar_loads import get_latest_staged_bars
from pricecast.operators.watchlists import (
    build_fetch_requests,
    filter_watched_symbols,
    get_watched_symbols,
)
from pricecast.operators.wide import get_column_symbols, frames_to_long, wide_to_long
from pricecast.session import cached
from pricecast.settings import (
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_SYMBOLS,
    RunSettings,
    Symbols,
    run_time,
)
from pricecast.sources.datasets import read_with_schema
from pricecast.sources.quote_files import read_quote_files
from pricecast.storage import Table, Warehouse
from pricecast.storage.specs import DELIVERY_ID_COLUMN, REJECTED_QUOTES


def ingest_downloads(
    warehouse: Warehouse,
    downloads_path: str,
    runs_path: str | None = None,
    *,
    symbols: Symbols | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    run_ts: datetime | None = None,
    replace: bool = False,
    date_format: str | None = None,
) -> JobReport:
    """Run the daily ingest: read landed downloads, clean them and load them into the price table.

    A bar never overwrites one from the same or a later download, whether that was loaded by this
    job or by the streaming job.

    Args:
        warehouse: provides the table location and layer name.
        downloads_path: path to Parquet files of long-format quotes.
        runs_path: path to the fetch run log. If set, each download uses the symbols, lookback and
            timestamp of its own run.
        symbols: the symbols to load; an additional filter when ``runs_path`` is set.
        lookback_days: the number of days to load; with ``runs_path``, the default for runs that
            do not specify one.
        run_ts: the run timestamp, used when there is no run log.
        replace: overwrite the table instead of upserting, and use only the latest day's logged
            runs, so that the table holds a single rolling window.
        date_format: a Spark datetime pattern for dates not formatted as ``yyyy-MM-dd``.
    """
    quotes = read_with_schema(
        warehouse.spark, downloads_path, schemas.QUOTE_ROWS
    ).withColumns(
        {
            "quote_date": normalize_date_text(F.col("quote_date"), date_format),
            DELIVERY_ID_COLUMN: "batch_id",
        }
    )
    if runs_path is None:
        watched_symbols = DEFAULT_SYMBOLS if symbols is None else symbols
        settings = RunSettings(watched_symbols, run_time(run_ts), lookback_days)
        return ingest_quotes(warehouse, quotes, settings, replace=replace)
    fetch_runs = read_with_schema(warehouse.spark, runs_path, schemas.FETCH_RUNS)
    if replace:
        fetch_runs = _filter_latest_run_date(fetch_runs)
    requests = build_fetch_requests(fetch_runs, lookback_days)
    if symbols is not None:
        requests = filter_watched_symbols(requests, symbols)
    # The landing directory also contains downloads from earlier days; filter them out in the scan.
    recent_quotes = quotes.filter(
        F.col("batch_id") >= fetch_runs.agg(F.min("batch_id")).scalar()
    )
    with cached(requests):
        bars = cleaning.get_latest_bars(recent_quotes, requests).withColumnRenamed(
            "run_ts", "load_ts"
        )
        return _load_bars(warehouse.prices, bars, replace)


def ingest_quotes(
    warehouse: Warehouse,
    quotes: DataFrame,
    settings: RunSettings,
    *,
    replace: bool = False,
) -> JobReport:
    """Load quotes for the watched symbols within the lookback window before the run date."""
    bars = cleaning.get_latest_bars(cleaning.filter_to_lookback(quotes, settings))
    timestamped_bars = bars.withColumn("load_ts", timestamp_literal(settings.run_ts))
    return _load_bars(
        warehouse.prices,
        filter_watched_symbols(timestamped_bars, settings.symbols),
        replace,
    )


def ingest_files(
    warehouse: Warehouse,
    input_path: str,
    quarantine_path: str,
    *,
    file_type: str | None = None,
    date_format: str | None = None,
    run_ts: datetime | None = None,
    within: RunSettings | None = None,
) -> JobReport:
    """Load a directory of CSV and JSON Lines files using ``read_quote_files``.

    Each file is one download. File names are timestamped, so duplicate bars resolve to the file
    that sorts last. By default all bars are loaded with ``run_ts`` as their load time; if
    ``within`` is set, its symbols, lookback window and run time apply instead.
    """
    records = read_quote_files(
        warehouse.spark, input_path, file_type, quarantine_path, date_format
    )
    quotes = records.withColumnRenamed("file_name", "batch_id")
    if within:
        return ingest_quotes(warehouse, quotes, within)
    bars = cleaning.get_latest_bars(quotes).withColumn(
        "load_ts", timestamp_literal(run_time(run_ts))
    )
    return _load_bars(warehouse.prices, bars, replace=False)


def ingest_wide_table(
    warehouse: Warehouse, wide_df: DataFrame, settings: RunSettings
) -> JobReport:
    """Load downloads with flat or nested columns per symbol, as returned by ``read_wide_files``.

    The query plan grows with the number of symbols that have columns. For thousands of symbols,
    use long-format downloads or frames.
    """
    available_symbols = get_column_symbols(wide_df)
    watched_symbols = get_watched_symbols(warehouse.spark, settings.symbols)
    if "" not in available_symbols:
        watched_symbols = watched_symbols.filter(
            F.col("symbol").isin(*available_symbols)
        )
    elif isinstance(settings.symbols, DataFrame):
        raise TypeError(
            "bare columns serve every symbol, so give the symbols as text or a list"
        )
    symbols = [row.symbol for row in watched_symbols.collect()]
    quotes = wide_to_long(wide_df, symbols, keep=["batch_id", "row_ord", "quote_date"])
    return ingest_quotes(
        warehouse, quotes, dataclasses.replace(settings, symbols=symbols)
    )


def ingest_frames(warehouse: Warehouse, frames: DataFrame) -> JobReport:
    """Load downloads in the feed's wide format, each timestamped with its fetch time."""
    return _load_bars(
        warehouse.prices,
        cleaning.get_latest_bars(frames_to_long(frames)),
        replace=False,
    )


def upsert_staged(warehouse: Warehouse, staged_bars: DataFrame) -> JobReport:
    """Upsert staged bars, with the same result as applying their loads sequentially."""
    return _load_bars(
        warehouse.prices, get_latest_staged_bars(staged_bars), replace=False
    )


def quarantine_quotes(warehouse: Warehouse, quotes: DataFrame) -> JobReport:
    """Quarantine the quotes rejected by cleaning, with their raw fields and rejection reason."""
    audit = warehouse.table(REJECTED_QUOTES).insert_missing(
        cleaning.rejected_quotes(quotes)
    )
    return JobReport.done("quarantine", audit.rows)


def _filter_latest_run_date(runs: DataFrame) -> DataFrame:
    run_date = F.col("run_ts").cast("date")
    return runs.filter(run_date == runs.agg(F.max(run_date)).scalar())


def _load_bars(prices: Table, bars: DataFrame, replace: bool) -> JobReport:
    version_column = DELIVERY_ID_COLUMN if DELIVERY_ID_COLUMN in bars.columns else None
    audit = prices.replace(bars) if replace else prices.upsert(bars, version_column)
    if audit.rows == 0 and not replace:
        return JobReport.skipped("ingest", "no usable bars", prices.count())
    return JobReport.done("ingest", audit.rows, prices.count())
