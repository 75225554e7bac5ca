"""Panel data: many series as rows of ``series`` (any groupable type), ``ts`` (date) and ``value``.

A panel has one row per series and date and no missing values. Each series therefore has at most
366 points per year, which makes it safe to hold a whole series in one window partition or
array.
"""

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.bitmaps import bitmap_count_distinct, bitmap_bucket
from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_finite

_SUMMARY_COLUMNS = {
    "observations": "count(value)",
    "first_date": "min(ts)",
    "last_date": "max(ts)",
    "first_value": "min_by(value, ts)",
    "last_value": "max_by(value, ts)",
    "has_infinite": "bool_or(abs(value) = double('infinity'))",
}


def price_panel(
    prices: DataFrame, since: date | None = None, target: str = "close"
) -> DataFrame:
    """Build a panel from the ``target`` column of the price bars on or after ``since``."""
    if since is not None:
        prices = prices.filter(F.col("trade_date") >= date_literal(since))
    value = F.col(target).cast("double")
    return prices.filter(value.isNotNull() & ~F.isnan(value)).select(
        F.col("symbol").alias("series"),
        F.col("trade_date").alias("ts"),
        value.alias("value"),
    )


def daily_panel(
    df: DataFrame,
    series: Column | str,
    time: Column | str,
    target: Column | str,
    agg_func: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Build a panel by applying ``agg_func`` to the finite ``target`` values per series and day."""
    value = F.col("value").cast("double")
    return (
        df.select(series, time, target)
        .toDF("series", "ts", "value")
        .filter(F.isnotnull("series") & F.isnotnull("ts") & is_finite(value))
        .groupBy("series", F.col("ts").cast("date").alias("ts"))
        .agg(agg_func(value).cast("double").alias("value"))
    )


def summarize(panel: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per series with its count, endpoints, ``status`` and named ``aggregates``."""
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        panel.groupBy("series")
        .agg(*_summary_aggregates(), *extra_aggs)
        .withColumn("status", _status())
    )


def mark_repeated_dates(summaries: DataFrame, panel: DataFrame) -> DataFrame:
    """Set ``status`` to ``repeated_date`` for series with duplicate dates in ``panel``."""
    day = F.unix_date("ts")
    series_with_duplicates = (
        panel.groupBy("series", bitmap_bucket(day))
        .agg((F.count("*") > bitmap_count_distinct(day)).alias("repeats"))
        .filter("repeats")
        .select(F.col("series").alias("repeating"), "repeats")
        .distinct()
    )
    return (
        summaries.join(
            series_with_duplicates,
            F.col("series").eqNullSafe(F.col("repeating")),
            "left",
        )
        .withColumn(
            "status",
            F.when(F.col("repeats"), "repeated_date").otherwise(F.col("status")),
        )
        .drop("repeating", "repeats")
    )


def collect_sorted_points() -> Column:
    """Collect a series into an array of epoch ``day`` and ``value`` structs, oldest first."""
    return F.sort_array(
        F.collect_list(F.struct(F.unix_date("ts").alias("day"), "value"))
    )


def summarize_windows(panel: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the :func:`summarize` columns for multiple date ranges per series.

    ``windows`` has distinct rows of ``series``, ``start`` (inclusive) and ``end`` (exclusive);
    null means unbounded. A range join would produce a row per window and point. To avoid that,
    points are pre-aggregated into segments between consecutive window boundaries. The boundaries
    are then unioned with the segments in date order, and each window's summary is derived from
    running counts and the segments adjacent to its boundaries.
    """
    bounds = F.array(
        F.struct(F.coalesce("start", date_literal(date.min)), F.lit(True)),
        F.struct(F.coalesce("end", date_literal(date.max)), F.lit(False)),
    )
    boundaries = windows.select(
        "series", "start", "end", F.inline(bounds).alias("ts", "opens")
    )
    segments = _summarize_segments(panel, windows).select(
        "series",
        F.col("first_date").alias("ts"),
        F.struct(*_SUMMARY_COLUMNS).alias("stretch"),
    )

    # Boundaries sort before segments on the same date. Only SQL supports lag/lead IGNORE NULLS.
    window_spec = "PARTITION BY series ORDER BY ts, opens NULLS LAST"
    cumulative_spec = f"{window_spec} ROWS UNBOUNDED PRECEDING"
    running_stats = segments.unionByName(
        boundaries, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"coalesce(sum(stretch.observations) OVER ({cumulative_spec}), 0) AS seen",
        f"count_if(stretch.has_infinite) OVER ({cumulative_spec}) AS infinite_seen",
        f"if(opens, lead(stretch) IGNORE NULLS OVER ({window_spec}), NULL) AS first",
        f"if(opens, NULL, lag(stretch) IGNORE NULLS OVER ({window_spec})) AS last",
    )

    observations = F.max("seen") - F.min("seen")
    endpoints = (
        F.when(observations > 0, F.max(f"{side}.{side}_{name}")).alias(f"{side}_{name}")
        for name in ("date", "value")
        for side in ("first", "last")
    )
    return (
        running_stats.filter(F.isnotnull("opens"))
        .groupBy("series", "start", "end")
        .agg(
            observations.alias("observations"),
            *endpoints,
            (F.max("infinite_seen") > F.min("infinite_seen")).alias("has_infinite"),
        )
        .withColumn("status", _status())
    )


def _summarize_segments(panel: DataFrame, windows: DataFrame) -> DataFrame:
    """Summarize each series over the segments between consecutive window boundaries.

    The boundaries are collected to the driver; there is at most one per calendar day. Points
    before the first boundary are filtered out.
    """
    start = F.coalesce("start", date_literal(date.min))
    days = F.explode(F.array(F.unix_date(start), F.unix_date("end")))
    boundaries = sorted(
        day for (day,) in windows.select(days).dropna().distinct().collect()
    ) or [0]
    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="day", outputCol="stretch_no")
    filtered_panel = panel.filter(
        F.col("ts") >= F.date_from_unix_date(F.lit(boundaries[0]))
    )
    bucketed = bucketizer.transform(filtered_panel.withColumn("day", F.unix_date("ts")))
    return bucketed.groupBy("series", "stretch_no").agg(*_summary_aggregates())


def get_series_status(
    prices: DataFrame, watched_symbols: DataFrame, since: date
) -> DataFrame:
    """Report whether each watched symbol's closes on or after ``since`` are usable for training."""
    stored_symbols = prices.select("symbol", F.lit(True).alias("is_stored")).distinct()
    summary = summarize(price_panel(prices, since)).withColumnRenamed(
        "series", "symbol"
    )
    fallback_status = F.when(F.col("is_stored"), "no_data").otherwise("unknown_symbol")
    return (
        watched_symbols.join(stored_symbols, "symbol", "left")
        .join(summary, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("status", fallback_status).alias("status"),
            F.coalesce("observations", F.lit(0)).alias("observations"),
            "first_date",
            "last_date",
        )
    )


def is_trainable() -> Column:
    """Return true for a summarized series with status ``ok``: at least two points, all finite."""
    return F.col("status") == "ok"


def _summary_aggregates() -> list[Column]:
    return [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _SUMMARY_COLUMNS.items()
    ]


def _status() -> Column:
    return (
        F.when(F.col("observations") == 0, "no_data")
        .when(F.col("observations") == 1, "too_short")
        .when(F.col("has_infinite"), "not_finite")
        .otherwise("ok")
    )
