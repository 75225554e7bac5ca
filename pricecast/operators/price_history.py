"""Audits and views of the stored price history.

The price table has one row per symbol and date, so a window over one symbol holds at most one row
per calendar day. The table grows mainly by adding symbols, which are distributed across tasks.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricecast.functions.dates import is_weekday, weekday_number
from pricecast.functions.numeric import finite_or_null, is_finite, is_usable_price
from pricecast.operators.bar_loads import filter_from_min_date, replace_nan_prices
from pricecast.operators.merging import keep_latest
from pricecast.schemas import BAR_KEY, PRICE_MEASURES

# Thresholds for the change in adj_close / close: outside the first range it is an adjustment event
# rather than rounding noise, and outside the second it is too large for a dividend.
_NOISE_RANGE = (0.998, 1.002)
_DIVIDEND_RANGE = (0.8, 1.2)


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def find_rule_violations(prices: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Comparisons with null are not violations."""
    high, low = F.col("high"), F.col("low")
    rules = {
        "missing_close": F.isnull("close"),
        "not_finite": F.greatest(*map(F.abs, PRICE_MEASURES)) == math.inf,
        "not_positive": F.least(*PRICE_MEASURES) <= 0,
        "high_below_low": high < low,
        "open_outside_range": ~F.col("open").between(low, high),
        "close_outside_range": ~F.col("close").between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    checked = replace_nan_prices(prices).select(
        *BAR_KEY, F.explode(violations).alias("rule_name")
    )
    return checked.dropna(subset="rule_name")


def build_market_calendar(prices: DataFrame) -> DataFrame:
    """Return ``traded`` and ``live`` symbol counts and ``is_market_day`` per weekday with a close.

    A symbol is live from its first close to its last. The market was open if most live symbols
    traded, which identifies holidays without an exchange calendar. The running count is computed
    in a single partition, over one row per date.
    """
    days = _get_traded_weekdays(prices)
    changes = F.array(
        F.struct(F.min("trade_date").alias("trade_date"), F.lit(1).alias("change")),
        F.struct(
            F.date_add(F.max("trade_date"), 1).alias("trade_date"),
            F.lit(-1).alias("change"),
        ),
    )
    listings = (
        days.groupBy("symbol").agg(changes.alias("changes")).select(F.inline("changes"))
    )
    live_count = F.sum("change").over(Window.orderBy("trade_date"))
    return (
        days.unionByName(listings, allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(F.count("symbol").alias("traded"), F.sum("change").alias("change"))
        .select("trade_date", "traded", live_count.alias("live"))
        .filter(F.col("traded") > 0)
        .withColumn("is_market_day", F.col("traded") * 2 > F.col("live"))
    )


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Find the ranges of missing market days between each symbol's consecutive closes.

    Market days are numbered, so gap lengths are computed by subtraction without enumerating the
    missing days. The calendar is broadcast: it has at most 262 rows a year.
    """
    market_day = F.when(F.col("is_market_day"), F.col("trade_date"))
    preceding = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    calendar = build_market_calendar(prices).withColumns(
        {
            "days_before": F.count(market_day).over(preceding),
            "gap_end": F.max(market_day).over(preceding),
            "gap_start": F.min(market_day).over(following),
        }
    )
    days_through = F.col("days_before") + F.col("is_market_day").cast("int")
    gap_start_lookup = calendar.select(
        F.col("trade_date").alias("previous_date"),
        "gap_start",
        days_through.alias("days_through"),
    )
    gap_end_lookup = calendar.select("trade_date", "gap_end", "days_before")
    return (
        _get_traded_weekdays(prices)
        .withColumn("previous_date", F.lag("trade_date").over(_symbol_window()))
        .filter(weekday_number("trade_date") - weekday_number("previous_date") > 1)
        .join(F.broadcast(gap_start_lookup), "previous_date")
        .join(F.broadcast(gap_end_lookup), "trade_date")
        .withColumn("missing_days", F.col("days_before") - F.col("days_through"))
        .filter(F.col("missing_days") > 0)
        .select("symbol", "gap_start", "gap_end", "missing_days")
    )


def _get_traded_weekdays(prices: DataFrame) -> DataFrame:
    return prices.filter(is_finite("close") & is_weekday("trade_date")).select(*BAR_KEY)


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill each symbol's finite closes to every calendar day of its history."""
    days_to_next = F.datediff(F.lead("trade_date").over(_symbol_window()), "trade_date")
    return (
        prices.filter(is_finite("close"))
        .withColumn("days_held", F.coalesce(days_to_next, F.lit(1)))
        .withColumn(
            "days_stale", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1))
        )
        .select(
            "symbol",
            F.date_add("trade_date", "days_stale").alias("ts"),
            "close",
            "days_stale",
        )
    )


def detect_adjustment_events(prices: DataFrame) -> DataFrame:
    """Find the dates on which ``adj_close / close`` jumps and classify the likely cause."""
    factor_change = F.col("factor_change")
    event_kind = (
        F.when(~factor_change.between(*_DIVIDEND_RANGE), "split")
        .when(factor_change > 1, "dividend")
        .otherwise("restatement")
    )
    return (
        prices.filter(is_usable_price("close") & is_usable_price("adj_close"))
        .withColumn("factor", F.col("adj_close") / F.col("close"))
        .select(
            *BAR_KEY,
            F.lag("trade_date").over(_symbol_window()).alias("previous_date"),
            F.try_divide("factor", F.lag("factor").over(_symbol_window())).alias(
                "factor_change"
            ),
        )
        .filter(~factor_change.between(*_NOISE_RANGE))
        .withColumn("event_kind", event_kind)
    )


def detect_restatements(prices: DataFrame, staged: DataFrame) -> DataFrame:
    """Find the symbols whose staged and stored adjustment factors differ, with their ``ratio``.

    A dividend or split scales ``adj_close / close`` by the same ratio on all earlier days. It is
    estimated from the latest load that overlaps the stored bars, using the median for robustness
    to bad ticks.
    """

    def compute_factors(bars: DataFrame, alias: str, *extra_cols: str) -> DataFrame:
        usable = bars.filter(is_usable_price("close") & is_usable_price("adj_close"))
        return usable.select(
            *BAR_KEY, *extra_cols, (F.col("adj_close") / F.col("close")).alias(alias)
        )

    ratios = (
        compute_factors(staged, "new", "load_id")
        .distinct()
        .join(
            compute_factors(filter_from_min_date(prices, staged, "trade_date"), "old"),
            list(BAR_KEY),
        )
        .groupBy("symbol", "load_id")
        .agg(F.median(F.try_divide("new", "old")).alias("ratio"))
    )
    latest = keep_latest(ratios, ["symbol"], "load_id")
    return latest.filter(~F.col("ratio").between(*_NOISE_RANGE)).select(
        "symbol", "ratio"
    )


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Return the bars with closes split-adjusted to the share basis of the symbol's latest bar.

    Splits are detected as in :func:`detect_adjustment_events`. Unlike ``adj_close``, the result is
    not adjusted for dividends and has no gaps where the feed sent no adjusted close.
    """
    has_usable_prices = is_usable_price("close") & is_usable_price("adj_close")
    preceding = Window.partitionBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    previous_factor = F.last("factor", ignorenulls=True).over(
        preceding.orderBy("trade_date")
    )
    split_ratio = F.when(~F.col("change").between(*_DIVIDEND_RANGE), F.col("change"))
    cumulative_split_ratio = F.product(split_ratio).over(
        preceding.orderBy(F.desc("trade_date"))
    )
    return (
        prices.withColumn(
            "factor", F.when(has_usable_prices, F.col("adj_close") / F.col("close"))
        )
        .withColumn("change", F.try_divide("factor", previous_factor))
        .withColumn(
            "close",
            F.try_divide("close", F.coalesce(cumulative_split_ratio, F.lit(1.0))),
        )
        .select(*prices.columns)
    )


def aggregate_monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars with a finite close by calendar month and add the monthly return."""
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    previous_close = F.lag("close").over(month_window)
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    month_return = F.when(
        is_consecutive & (previous_close > 0), F.col("close") / previous_close - 1
    )
    return (
        prices.filter(is_finite("close"))
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bar_count"),
            F.min_by("open", F.when(is_finite("open"), F.col("trade_date"))).alias(
                "open"
            ),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum(F.col("volume").cast("decimal(20,0)"))
            .try_cast("bigint")
            .alias("volume"),
        )
        .withColumn("month_return", month_return)
    )


def compute_rolling_stats(prices: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the return, drawdown, rolling mean and rolling volatility for each usable close.

    The rolling statistics cover the last ``window_size`` bars.
    """
    close = F.col("close")
    rolling_window = _symbol_window().rowsBetween(1 - window_size, Window.currentRow)
    cumulative_window = _symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(_symbol_window())
    mean = F.when(row_number >= window_size, F.avg(close).over(rolling_window))
    volatility = F.when(
        row_number > window_size, F.stddev_samp("day_return").over(rolling_window)
    )
    return (
        prices.filter(is_usable_price("close"))
        .withColumn("day_return", close / F.lag(close).over(_symbol_window()) - 1)
        .select(
            *BAR_KEY,
            "day_return",
            mean.alias(f"mean_{window_size}"),
            volatility.alias(f"volatility_{window_size}"),
            (close / F.max(close).over(cumulative_window) - 1).alias("drawdown"),
        )
    )
