"""Parse and deduplicate raw long-format quotes into daily bars.

A raw quote has ``batch_id`` (its download batch), ``row_ord`` (its position in the batch),
``symbol``, ``quote_date`` and the six measures, either as strings or already typed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions import feed_text
from pricecast.functions.bitmaps import bitmap_agg, unpack, bitmap_bucket
from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import nan_to_null, whole_or_null
from pricecast.operators.merging import top_per_group
from pricecast.operators.skew import LOOKUP_ROWS_PER_SALT, lookup_join
from pricecast.operators.watchlists import is_in_requested_range, get_watched_symbols
from pricecast.schemas import BAR_KEY, MEASURES, QUOTE_FIELDS, QUOTE_ROWS
from pricecast.session import materialize
from pricecast.settings import RunSettings

DOWNLOAD_BAR_KEY = ("batch_id", *BAR_KEY)


def parse_quote_fields(quotes: DataFrame) -> dict[str, Column]:
    """Return expressions that parse ``symbol``, ``trade_date`` and the measures from raw quotes."""
    dtypes = dict(quotes.dtypes)
    return {
        "symbol": feed_text.normalize_symbol("symbol"),
        "trade_date": _parse_quote_date(),
        **{name: _parse_measure(name, dtypes[name]) for name in MEASURES},
    }


def _parse_quote_date() -> Column:
    return feed_text.parse_trade_date(F.col("quote_date").cast("string"))


def _parse_measure(name: str, data_type: str) -> Column:
    if data_type in ("double", "float"):
        value = F.col(name).cast("double")
        return whole_or_null(value) if name == "volume" else nan_to_null(value)
    text = F.col(name).cast("string")
    return (
        feed_text.parse_volume(text)
        if name == "volume"
        else feed_text.parse_price(text)
    )


def parse_quotes(quotes: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse each quote's key and the given measures, setting unparseable values to null.

    ``adj_close_sent`` indicates whether the feed populated ``adj_close``, parseable or not.
    """
    fields = parse_quote_fields(quotes)
    is_string = dict(quotes.dtypes)["adj_close"] == "string"
    source_adj_close = F.col("adj_close") if is_string else fields["adj_close"]
    # Use a generator to block predicate pushdown. Otherwise each filter and join on the key would
    # push its own copy of the parsing expression down to the scan, where it prunes nothing.
    key = F.inline(F.array(F.struct(*(fields[name].alias(name) for name in BAR_KEY))))
    return quotes.select(
        *(name for name in quotes.columns if name not in QUOTE_FIELDS),
        key,
        *(fields[name].alias(name) if name in measures else name for name in MEASURES),
        source_adj_close.isNotNull().alias("adj_close_sent"),
    )


def filter_to_lookback(quotes: DataFrame, settings: RunSettings) -> DataFrame:
    """Filter raw quotes to the lookback window, which ends before the run date."""
    trade_date = _parse_quote_date()
    start = date_literal(settings.window_start)
    end = date_literal(settings.run_ts.date())
    return quotes.filter((trade_date >= start) & (trade_date < end))


def get_watched_quotes(quotes: DataFrame, settings: RunSettings) -> DataFrame:
    """Return parsed quotes for watched symbols in the lookback window, including duplicates."""
    recent = parse_quotes(filter_to_lookback(quotes, settings))
    watched = get_watched_symbols(quotes.sparkSession, settings.symbols)
    return lookup_join(
        recent, watched, ["symbol"], spread_by=["row_ord"], how="left_semi"
    )


def clean_bars(quotes: DataFrame) -> DataFrame:
    """Deduplicate by batch, symbol and date, keeping the first quote with a parseable close.

    If a batch has no adjusted close at all for a symbol, ``adj_close`` falls back to the close;
    individual missing values stay null. Columns outside the raw quote schema are preserved and
    must be constant within a batch.

    Each task first aggregates its quotes to one row per bar, so the subsequent window sees at
    most one row per calendar day, however many duplicates the feed contains.
    """
    extra_cols = [name for name in quotes.columns if name not in QUOTE_ROWS]
    position = _position_if_priced()
    any_sent = F.bool_or("adj_close_sent").over(
        Window.partitionBy("batch_id", "symbol")
    )
    return (
        parse_quotes(quotes)
        .dropna(subset=list(BAR_KEY))
        .groupBy(*DOWNLOAD_BAR_KEY, *extra_cols)
        .agg(
            F.bool_or("adj_close_sent").alias("adj_close_sent"),
            *(F.min_by(name, position).alias(name) for name in MEASURES),
        )
        .withColumn(
            "adj_close", F.when(any_sent, F.col("adj_close")).otherwise(F.col("close"))
        )
        .dropna(subset="close")
        .select(*DOWNLOAD_BAR_KEY, *MEASURES, *extra_cols)
    )


def get_latest_bars(quotes: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Return the :func:`clean_bars` row from the latest batch with one, per symbol and date.

    If ``requests`` is given (see ``build_fetch_requests``), each batch is filtered to its
    requested symbols and dates, and each bar gets its request's ``run_ts``.

    Consecutive batches mostly overlap, so the latest quote for each bar is selected directly:
    each task emits one quote per bar, and the other measures are parsed only for selected rows.
    Measures are shuffled only once, and the bars stay partitioned by key for an upsert.
    """
    extra_cols = [name for name in quotes.columns if name not in QUOTE_ROWS]
    join_keys = ["batch_id", "symbol"]
    keyed = parse_quotes(quotes, measures=()).dropna(subset=list(BAR_KEY))
    if requests is not None:
        date_ranges = requests.select(*join_keys, "start_date", "end_date", "run_ts")
        requested = lookup_join(
            keyed, date_ranges, join_keys, spread_by=["row_ord"], how="inner"
        )
        keyed = requested.filter(is_in_requested_range(F.col("trade_date")))
        extra_cols.append("run_ts")
    measures = {
        name: _parse_measure(name, dict(keyed.dtypes)[name]) for name in MEASURES
    }
    close = measures.pop("close")
    valid_quotes = keyed.withColumn("close", F.explode(F.array(close))).filter(
        F.isnotnull("close")
    )
    latest = top_per_group(
        valid_quotes, BAR_KEY, [F.desc("batch_id"), "row_ord"], count=1
    )
    is_unadjusted = F.col("batch_id") == F.col("unadjusted_id")
    adj_close = F.when(is_unadjusted, F.col("close")).otherwise(measures["adj_close"])
    return (
        latest.join(_find_latest_unadjusted(keyed, close), list(BAR_KEY), "left")
        .withColumns(measures | {"adj_close": adj_close})
        .select(*DOWNLOAD_BAR_KEY, *MEASURES, *extra_cols)
    )


def _find_latest_unadjusted(quotes: DataFrame, close: Column) -> DataFrame:
    """For each bar, find the latest batch with its ``close`` but no adjusted close for its symbol.

    The batch id is returned as ``unadjusted_id``. Dates are shuffled as bitmaps and unpacked only
    after batches with an adjusted close are filtered out.
    """
    group_cols = ["batch_id", "symbol"]
    epoch_day = F.unix_date("trade_date")
    unadjusted_day = F.when(
        ~F.col("adj_close_sent"), F.when(close.isNotNull(), epoch_day)
    )
    date_bitmaps = (
        quotes.groupBy(*group_cols, bitmap_bucket(epoch_day))
        .agg(
            F.bool_or("adj_close_sent").alias("sent"),
            bitmap_agg(unadjusted_day).alias("bits"),
        )
        .withColumn("any_sent", F.bool_or("sent").over(Window.partitionBy(*group_cols)))
        .filter(~F.col("any_sent"))
    )
    return (
        unpack(date_bitmaps, "day")
        .groupBy("symbol", F.date_from_unix_date("day").alias("trade_date"))
        .agg(F.max("batch_id").alias("unadjusted_id"))
    )


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return the distinct raw quotes :func:`clean_bars` drops, each with its first ``reason``.

    All checks are row-level except duplicate detection, which joins against the bars that occur
    more than once in a batch. As long as that lookup is small, raw text is shuffled only for
    rejected quotes.
    """
    join_keys = ["batch_id", "bar_symbol", "trade_date"]
    position = _position_if_priced()
    dup_keys = materialize(
        parse_quotes(quotes)
        .dropna(subset=list(BAR_KEY))
        .groupBy("batch_id", F.col("symbol").alias("bar_symbol"), "trade_date")
        .agg(
            F.min(position).alias("first_ord"),
            F.max(position).alias("last_ord"),
            F.count("*").alias("count"),
        )
        .filter(
            (F.col("first_ord") < F.col("last_ord"))
            | (F.col("count") > LOOKUP_ROWS_PER_SALT)
        )
    )
    fields = parse_quote_fields(quotes)
    keyed = quotes.withColumns(
        {"bar_symbol": fields["symbol"], "trade_date": fields["trade_date"]}
    )
    reason = (
        F.when(F.isnull("bar_symbol"), "no_symbol")
        .when(F.isnull("trade_date"), "bad_date")
        .when(F.isnull("close"), "no_close")
        .when(fields["close"].isNull(), "bad_close")
        .when(F.col("row_ord") > F.col("first_ord"), "duplicate")
    )
    return (
        lookup_join(
            keyed,
            dup_keys,
            join_keys,
            spread_by=["row_ord"],
            how="left",
            counts=dup_keys,
        )
        .select(*quotes.columns, reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def _position_if_priced() -> Column:
    """Return a parsed quote's ``row_ord``, or null if it has no close and cannot produce a bar."""
    return F.when(F.col("close").isNotNull(), F.col("row_ord"))
