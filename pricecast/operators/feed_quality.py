"""Data quality reports for the feed. Each aggregates the quotes before joining them to runs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.bitmaps import (
    bitmap_agg,
    bitmap_count_distinct,
    unpack,
    bitmap_bucket,
)
from pricecast.functions.feed_text import normalize_symbol
from pricecast.operators.cleaning import parse_quotes, parse_quote_fields
from pricecast.operators.merging import anti_join_history
from pricecast.operators.skew import scan_blocks, split_into_blocks
from pricecast.operators.watchlists import build_fetch_requests, is_in_requested_range
from pricecast.schemas import BAR_KEY, MEASURES
from pricecast.session import materialize

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_fields(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Count distinct quotes with null, unparseable or negative values per run date and measure."""
    fields = parse_quote_fields(quotes)
    parsed = quotes.withColumns({f"{name}_value": fields[name] for name in MEASURES})
    counts = {"total_rows": _count_distinct_quotes(F.lit(True))}
    for name in MEASURES:
        counts[f"{name}_sent"] = _count_distinct_quotes(F.isnotnull(name))
        counts[f"{name}_readable"] = _count_distinct_quotes(
            F.isnotnull(f"{name}_value")
        )
        counts[f"{name}_negative"] = _count_distinct_quotes(F.col(f"{name}_value") < 0)
    sums = [F.sum(name).alias(name) for name in counts]
    daily_counts = (
        parsed.groupBy("batch_id", bitmap_bucket("row_ord"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("batch_id")
        .agg(*sums)
        .join(runs, "batch_id")
        .groupBy(F.col("run_ts").cast("date").alias("run_date"))
        .agg(*sums)
    )

    def build_profile(name: str) -> Column:
        total, sent, readable = map(
            F.col, ("total_rows", f"{name}_sent", f"{name}_readable")
        )
        return F.struct(
            F.lit(name).alias("measure"),
            total,
            (total - sent).alias("null_rows"),
            (sent - readable).alias("unreadable_rows"),
            F.col(f"{name}_negative").alias("negative_rows"),
            (readable / total).alias("usable_share"),
        )

    return daily_counts.select(
        "run_date", F.inline(F.array(*map(build_profile, MEASURES)))
    )


def _count_distinct_quotes(condition: Column) -> Column:
    """Count the distinct quotes that meet ``condition`` within one bitmap bucket of a batch."""
    return bitmap_count_distinct(F.when(condition, F.col("row_ord")))


def missing_symbols(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the requested symbols for which a run received no usable bar, with the ``reason``.

    The quotes are scanned once and aggregated into bitmaps of row positions and dates with a close.
    """
    request_key = ["batch_id", "symbol"]
    close_day = F.when(F.isnotnull("close"), F.unix_date("trade_date")).cast("bigint")
    bitmaps = materialize(
        parse_quotes(quotes)
        .select(
            *request_key,
            F.posexplode(F.array("row_ord", close_day)).alias("is_day", "number"),
        )
        .groupBy(*request_key, "is_day", bitmap_bucket("number"))
        .agg(bitmap_agg(F.col("number")).alias("bits"))
    )
    rows_received = F.sum(F.bit_count("bits")).alias("rows_received")
    received = bitmaps.filter("is_day = 0").groupBy(*request_key).agg(rows_received)
    fulfilled = (
        _get_requested_bar_keys(bitmaps.filter("is_day = 1"), runs)
        .select(*request_key)
        .distinct()
    )
    delivered = received.select("batch_id", F.lit(True).alias("delivered")).distinct()
    reason = (
        F.when(F.isnull("delivered"), "empty_download")
        .when(F.isnull("rows_received"), "not_returned")
        .otherwise("unusable")
    )
    return (
        build_fetch_requests(runs.join(delivered, "batch_id", "left"))
        .join(fulfilled, request_key, "left_anti")
        .join(received, request_key, "left")
        .select(*request_key, "rows_received", reason.alias("reason"))
        .fillna({"rows_received": 0})
    )


def load_summary(quotes: DataFrame, runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return fetched, loaded and new row counts per run, and the table size if loaded in run order.

    Runs are not replayed: a bar counts as new in the first run that loads it, unless it is already
    in ``stored``. The quotes are scanned once and aggregated to about one row per batch, symbol
    and two-month period.
    """
    close_day = F.when(F.isnotnull("close"), F.unix_date("trade_date"))
    bitmaps = materialize(
        parse_quotes(quotes)
        .groupBy("batch_id", "symbol", bitmap_bucket(close_day))
        .agg(bitmap_agg(close_day).alias("bits"), F.count("*").alias("rows"))
    )
    loaded = _get_requested_bar_keys(bitmaps, runs)
    first_loads = loaded.groupBy(*BAR_KEY).agg(F.min("batch_id").alias("batch_id"))
    metrics = {
        "rows_fetched": (bitmaps, F.sum("rows")),
        "rows_loaded": (loaded, F.count("*")),
        "rows_new": (anti_join_history(first_loads, stored, BAR_KEY), F.count("*")),
    }
    batch_counts = (
        df.groupBy("batch_id").agg(count.alias(name))
        for name, (df, count) in metrics.items()
    )
    join_counts = partial(DataFrame.join, on="batch_id", how="left")
    run_counts = reduce(join_counts, batch_counts, runs.select("batch_id")).fillna(0)

    blocks = split_into_blocks(run_counts, keys=[], order="batch_id", sized_by=runs)
    initial_row_count = stored.agg(F.count("*")).scalar()
    return scan_blocks(blocks, keys=[], order="batch_id", weight="rows_new").select(
        "batch_id",
        F.when(F.col("rows_loaded") == 0, "skipped")
        .otherwise("loaded")
        .alias("status"),
        *metrics,
        (initial_row_count + F.col("running_total")).alias("table_rows"),
    )


def _get_requested_bar_keys(date_bitmaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Unpack bitmaps of dates with a close into one row per requested batch, symbol and date."""
    return (
        date_bitmaps.join(build_fetch_requests(runs), ["batch_id", "symbol"])
        .transform(unpack, "day")
        .withColumn("trade_date", F.date_from_unix_date(F.col("day").cast("int")))
        .filter(is_in_requested_range(F.col("trade_date")))
    )


def estimate_feed_cardinality(quotes: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the distinct symbols and bars delivered, per ``run_day`` and overall (``ALL``).

    Each batch is aggregated into HyperLogLog sketches, which are then merged by day and overall.
    """
    bar_key = F.concat(F.col("trade_date").cast("string"), "symbol")
    daily_sketches = (
        parse_quotes(quotes)
        .dropna(subset=list(BAR_KEY))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("symbol", _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(bar_key, _SKETCH_BITS).alias("bars"),
        )
        .join(runs, "batch_id")
        .groupBy(F.col("run_ts").cast("date").cast("string").alias("run_day"))
        .agg(*_merge_sketches())
    )
    overall_sketches = daily_sketches.agg(
        F.lit("ALL").alias("run_day"), *_merge_sketches()
    )
    return daily_sketches.unionByName(overall_sketches).select(
        "run_day",
        "row_count",
        F.hll_sketch_estimate("symbols").alias("approx_symbols"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
    )


def _merge_sketches() -> list[Column]:
    return [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("symbols", True).alias("symbols"),
        F.hll_union_agg("bars", True).alias("bars"),
    ]


def find_frequent_symbols(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every symbol with at least ``min_share`` of the quotes, and none below half of that.

    A fixed-size frequent-items sketch is built in one pass, avoiding a shuffle by symbol. It has
    enough counters to keep each count's error well under a tenth of ``min_share`` of all rows.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(100 / min_share)
    top_symbols = F.call_function(
        "approx_top_k", "symbol", F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        quotes.select(normalize_symbol("symbol").alias("symbol"))
        .dropna()
        .agg(top_symbols.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("symbol", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
