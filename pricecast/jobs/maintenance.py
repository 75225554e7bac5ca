"""Maintenance jobs for the price table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.dates import date_literal, timestamp_literal
from pricecast.functions.numeric import is_finite
from pricecast.jobs.report import JobReport
from pricecast.operators.bar_loads import get_latest_staged_bars
from pricecast.operators.price_history import detect_restatements
from pricecast.session import materialize
from pricecast.settings import run_time
from pricecast.storage import Warehouse


def backfill_bars(warehouse: Warehouse, staged_bars: DataFrame) -> JobReport:
    """Insert missing bars from staging; existing bars are never updated, even by corrections."""
    prices = warehouse.prices
    prices.recover()
    count_before = prices.count()
    prices.insert_missing(get_latest_staged_bars(staged_bars))
    count_after = prices.count()
    return JobReport.done("backfill_bars", count_after - count_before, count_after)


def restate_adjusted(
    warehouse: Warehouse, staged_bars: DataFrame, run_ts: datetime | None = None
) -> JobReport:
    """Rescale all stored adjusted closes of symbols whose staged bars show a new dividend or split.

    This avoids refetching the history. It does not load the staged bars and must run before they
    are loaded. Afterwards the stored and staged adjustment factors match, so a rerun is a no-op.
    """
    prices = warehouse.prices
    prices.recover()
    ratios = materialize(detect_restatements(prices.read(), staged_bars))
    restated_columns = {
        "adj_close": F.col("adj_close") * F.col("ratio"),
        "load_ts": timestamp_literal(run_time(run_ts)),
    }
    affected_bars = (
        prices.stored().filter(is_finite("adj_close")).join(ratios, "symbol")
    )
    audit = prices.upsert(affected_bars.withColumns(restated_columns))
    if not audit.rows:
        return JobReport.skipped("restate", "no new dividend or split")
    return JobReport.done("restate", audit.rows)


def withdraw_bars(warehouse: Warehouse, keys: DataFrame) -> JobReport:
    """Delete the bars matching ``keys`` on symbol and date; unmatched keys are ignored."""
    warehouse.prices.delete_keys(keys)
    return JobReport.done("withdraw_bars", 0, warehouse.prices.count())


def compact_prices(warehouse: Warehouse) -> JobReport:
    """Compact the small files created by appends, which slow down reads."""
    row_count = warehouse.prices.compact()
    if not row_count:
        return JobReport.skipped("compact", "no partition has several small files")
    return JobReport.done("compact", row_count)


def expire_bars(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Delete bars dated before ``cutoff`` and summarize deleted and retained rows per symbol."""
    prices = warehouse.prices
    prices.recover()
    expired_bars = prices.read().filter(F.col("trade_date") < date_literal(cutoff))
    deleted_counts = materialize(
        expired_bars.groupBy("symbol").agg(F.count("*").alias("rows_removed"))
    )
    prices.delete_before(cutoff)
    retained_stats = (
        prices.read()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("rows_kept"),
            F.min("trade_date").alias("first_kept"),
            F.max("trade_date").alias("last_kept"),
        )
    )
    return deleted_counts.join(retained_stats, "symbol", "full").fillna(0)
