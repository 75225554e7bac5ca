"""Parsing of user-entered symbol lists into the filters and fetch requests that jobs use."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.feed_text import normalize_symbol
from pricecast.functions.json_text import json_array_items
from pricecast.settings import DEFAULT_LOOKBACK_DAYS, Symbols

MAX_FILTER_SYMBOLS = 500


def normalize_symbols(raw_symbols: Column | str) -> Column:
    """Normalize an array of raw symbols, dropping nulls and blanks but keeping duplicates."""
    return F.array_compact(F.transform(raw_symbols, normalize_symbol))


def parse_symbols(text: Column) -> Column:
    """Parse a symbols setting as a JSON array, falling back to comma-separated values."""
    return normalize_symbols(F.coalesce(json_array_items(text), F.split(text, ",")))


def get_watched_symbols(spark: SparkSession, symbols: Symbols) -> DataFrame:
    """Return the distinct normalized ``symbol`` values from a DataFrame, string or sequence."""
    if isinstance(symbols, DataFrame):
        return (
            symbols.select(normalize_symbol("symbol").alias("symbol"))
            .dropna()
            .distinct()
        )
    text = symbols if isinstance(symbols, str) else json.dumps(list(symbols))
    distinct_symbols = F.array_distinct(parse_symbols(F.lit(text)))
    return spark.range(1, numPartitions=1).select(
        F.explode(distinct_symbols).alias("symbol")
    )


def collect_watched_symbols(
    spark: SparkSession, symbols: str | Sequence[str]
) -> list[str]:
    """Collect :func:`get_watched_symbols` into a list, for symbols already in driver memory."""
    return [row.symbol for row in get_watched_symbols(spark, symbols).collect()]


def filter_watched_symbols(
    df: DataFrame, symbols: Symbols, column: str = "symbol"
) -> DataFrame:
    """Keep the rows with a watched symbol in ``column``; repeated symbols do not duplicate rows.

    A few symbols given as a string or list become an ``isin`` filter, which lets a scan skip most
    of a sorted table. Other inputs use a semi join, which Spark may broadcast if small enough.
    """
    spark = df.sparkSession
    if not isinstance(symbols, DataFrame):
        symbol_list = collect_watched_symbols(spark, symbols)
        if len(symbol_list) <= MAX_FILTER_SYMBOLS:
            return df.filter(F.col(column).isin(symbol_list))
    return df.join(
        get_watched_symbols(spark, symbols).toDF(column), column, "left_semi"
    )


def get_watchlist_members(watchlist: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``list_id`` and normalized ``symbol``."""
    members = watchlist.select("list_id", normalize_symbol("symbol").alias("symbol"))
    return members.dropna(subset="symbol").distinct()


def build_fetch_requests(
    runs: DataFrame, default_lookback: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Build one fetch request per run and distinct symbol.

    The date range is from ``start_date`` (inclusive) to ``end_date`` (exclusive), the run date.
    ``mentions`` counts the symbol's occurrences in the setting. Other columns of ``runs`` are kept.
    """
    passthrough_cols = [
        name for name in runs.columns if name not in ("stock_symbols", "lookback_days")
    ]
    end_date = F.col("run_ts").cast("date")
    start_date = F.date_sub(
        end_date, F.coalesce("lookback_days", F.lit(default_lookback))
    )
    exploded = runs.select(
        *passthrough_cols,
        F.explode(parse_symbols(F.col("stock_symbols"))).alias("symbol"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
    )
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("mentions"))


def is_in_requested_range(day: Column) -> Column:
    """Check whether ``day`` is in the date range of the fetch request joined to the row."""
    return (day >= F.col("start_date")) & (day < F.col("end_date"))
