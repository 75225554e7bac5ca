"""Operators for staged loads: typed bars with a ``load_id``, not yet in the price table."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numeric import nan_to_null
from pricecast.operators.merging import keep_latest
from pricecast.operators.skew import scan_blocks, split_into_blocks
from pricecast.schemas import BAR_KEY, MEASURES, PRICE_MEASURES


def replace_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null so that missing values have a single representation."""
    return bars.withColumns({name: nan_to_null(name) for name in PRICE_MEASURES})


def get_latest_staged_bars(staged: DataFrame) -> DataFrame:
    """Return the bar with the highest ``load_id`` per symbol and date, with NaN prices as null."""
    return replace_nan_prices(keep_latest(staged, BAR_KEY, "load_id"))


def filter_from_min_date(
    prices: DataFrame, other: DataFrame, date_col: str
) -> DataFrame:
    """Keep bars on or after the earliest ``date_col`` in ``other``, so a join can skip the rest."""
    min_date = other.agg(F.min(date_col)).scalar()
    return prices.filter(F.col("trade_date") >= min_date)


def build_change_report(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the bars per symbol an upsert would insert, update, rewrite unchanged or not touch."""

    def pack_measures(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*BAR_KEY, F.struct(*MEASURES).alias(name))

    old, new = F.col("old"), F.col("new")
    is_equal = reduce(and_, (old[name].eqNullSafe(new[name]) for name in MEASURES))
    is_changed = old.isNotNull() & ~is_equal
    stored_in_range = replace_nan_prices(
        filter_from_min_date(stored, staged, "trade_date")
    )
    change_counts = (
        pack_measures(get_latest_staged_bars(staged), "new")
        .join(pack_measures(stored_in_range, "old"), list(BAR_KEY), "left")
        .groupBy("symbol")
        .agg(
            F.count_if(old.isNull()).alias("inserted"),
            F.count_if(is_changed).alias("changed"),
            F.count_if(old.isNotNull() & is_equal).alias("unchanged"),
            F.min(F.when(is_changed, F.col("trade_date"))).alias("first_changed"),
        )
    )
    untouched = (F.col("count") - F.col("changed") - F.col("unchanged")).alias(
        "untouched"
    )
    return (
        change_counts.join(stored.groupBy("symbol").count(), "symbol", "full")
        .fillna(0)
        .select(
            "symbol", "inserted", "changed", "unchanged", untouched, "first_changed"
        )
    )


def build_revision_history(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each staged bar's close, with validity intervals.

    A bar's entries are its stored row, if any, followed by its loads in order. Consecutive entries
    with the same close form one version. A hot key may appear in a large share of all loads; to
    handle that skew, its entries are scanned in blocks rather than in a single window.
    """
    entry_cols = [*BAR_KEY, nan_to_null("close").alias("close"), "load_ts"]
    incoming = staged.select(*entry_cols, "load_id").distinct()
    in_range = filter_from_min_date(stored, staged, "trade_date")
    existing = in_range.join(
        incoming.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    # The stored row gets a null load_id, which sorts before every load.
    entries = incoming.unionByName(
        existing.select(*entry_cols), allowMissingColumns=True
    )
    blocks = split_into_blocks(entries, BAR_KEY, "load_id", sized_by=staged)

    is_new_version = F.isnull("previous") | ~F.col("previous.close").eqNullSafe(
        F.col("close")
    )
    version_starts = (
        scan_blocks(blocks, BAR_KEY, "load_id", carry=["close"])
        .filter(is_new_version)
        .withColumnsRenamed({"running_total": "entry_no", "group_total": "entry_count"})
    )
    next_entry_no = F.coalesce("next.entry_no", F.col("entry_count") + 1)
    return scan_blocks(
        version_starts, BAR_KEY, "load_id", carry=["load_ts", "entry_no"]
    ).select(
        *BAR_KEY,
        F.col("running_total").cast("int").alias("version_no"),
        "close",
        F.col("load_ts").alias("valid_from"),
        F.col("next.load_ts").alias("valid_to"),
        (next_entry_no - F.col("entry_no")).alias("entries"),
    )
