"""Incremental fetch planning, to avoid refetching every symbol's full window on every run."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.dates import date_literal, is_weekday
from pricecast.functions.numeric import is_finite
from pricecast.operators.cleaning import clean_bars
from pricecast.operators.skew import scan_blocks, split_into_blocks
from pricecast.operators.watchlists import get_watched_symbols
from pricecast.schemas import BAR_KEY
from pricecast.session import materialize
from pricecast.settings import RunSettings


def summarize_corrections_by_age(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Count refetches and corrected closes by bar age in days.

    Use the age at which corrections stop as the ``overlap_days`` for :func:`fetch_plan`.
    """
    closes = materialize(clean_bars(quotes).select("batch_id", *BAR_KEY, "close"))
    blocks = split_into_blocks(closes, BAR_KEY, "batch_id", sized_by=closes)
    return (
        scan_blocks(blocks, BAR_KEY, "batch_id", carry=["close"])
        .filter(F.isnotnull("previous"))
        .groupBy("batch_id", "trade_date")
        .agg(
            F.count("*").alias("refetched"),
            F.count_if(F.col("close") != F.col("previous.close")).alias("corrected"),
        )
        .join(runs, "batch_id")
        .groupBy(
            F.datediff(F.col("run_ts").cast("date"), "trade_date").alias("age_days")
        )
        .agg(
            F.sum("refetched").alias("refetched"), F.sum("corrected").alias("corrected")
        )
        .withColumn("corrected_share", F.col("corrected") / F.col("refetched"))
    )


def fetch_plan(
    prices: DataFrame,
    settings: RunSettings,
    overlap_days: int = 7,
    holidays: Iterable[date] = (),
) -> DataFrame:
    """Return the non-overlapping date ranges to request for each watched symbol.

    A range runs from ``start_date`` (inclusive) to ``end_date`` (exclusive). Its ``reason`` is
    ``no_bars`` for the whole lookback window, ``latest`` for the days since the last close plus
    the ``overlap_days`` ending on it, ``head`` for the days before the first close, or ``gap``
    for those between two closes.

    Stored bars do not distinguish a market closure from an outage, so every weekday without a
    close is requested unless it is in ``holidays``. Corrections to older bars are not picked up,
    so refetch the full window periodically.
    """
    if overlap_days < 1:
        raise ValueError(f"overlap_days must be at least 1, not {overlap_days}")
    start = date_literal(settings.window_start)
    end = date_literal(settings.run_ts.date())
    day = F.col("trade_date")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    closes = prices.filter((day >= start) & (day < end) & is_finite("close")).select(
        *BAR_KEY
    )
    last_date = F.max(day).over(Window.partitionBy("symbol"))
    bounds = {
        "hole_start": F.coalesce(F.date_add(F.lag(day).over(symbol_window), 1), start),
        "tail_start": F.greatest(F.date_sub(last_date, overlap_days - 1), start),
        "is_last": day.eqNullSafe(last_date),
    }

    def build_range(start_date: Column, end_date: Column, reason: Column) -> Column:
        return F.struct(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            reason.alias("reason"),
        )

    gap_start = F.col("hole_start")
    gap_end = F.least(day, "tail_start")
    has_missing_day = (gap_start < gap_end) & F.exists(
        F.sequence(gap_start, F.date_sub(gap_end, 1)),
        lambda gap_day: is_weekday(gap_day)
        & ~gap_day.isin(*map(date_literal, holidays)),
    )
    gap = build_range(
        gap_start, gap_end, F.when(gap_start == start, "head").otherwise("gap")
    )
    tail = build_range(
        F.col("tail_start"), end, F.when(day.isNull(), "no_bars").otherwise("latest")
    )
    ranges = F.array_compact(
        F.array(F.when(has_missing_day, gap), F.when(F.col("is_last"), tail))
    )
    return (
        get_watched_symbols(prices.sparkSession, settings.symbols)
        .join(closes, "symbol", "left")
        .withColumns(bounds)
        .select("symbol", F.inline(ranges))
    )
