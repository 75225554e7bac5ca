"""Combined views of actual and predicted closes for downstream consumers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_finite, is_usable_price
from pricecast.operators.merging import anti_join_history, keep_latest, top_per_group
from pricecast.operators.skew import fan_out_join, salted_join
from pricecast.operators.watchlists import get_watchlist_members, filter_watched_symbols
from pricecast.settings import Symbols

ACTUAL = "ACTUAL"
FORECAST = "FORECAST"


def as_actuals(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Map bars to the final table schema."""
    return bars.select(
        "symbol",
        F.col("trade_date").alias("ts"),
        F.lit(ACTUAL).alias("source"),
        "close",
        F.lit(None).cast("string").alias("model_name"),
        *extra_cols,
    )


def as_forecasts(forecasts: DataFrame, *extra_cols: str) -> DataFrame:
    """Map forecasts to the final table schema, using ``predicted_close`` as ``close``."""
    return forecasts.select(
        "symbol",
        "ts",
        F.lit(FORECAST).alias("source"),
        F.col("predicted_close").alias("close"),
        "model_name",
        *extra_cols,
    )


def union_actuals_and_forecasts(
    prices: DataFrame, forecasts: DataFrame, model_name: str | None
) -> DataFrame:
    """Union all closes with one model's predictions, or all models' if ``model_name`` is ``None``.

    Past predictions are kept alongside the actual closes so that the two can be compared.
    """
    if model_name is not None:
        forecasts = forecasts.filter(F.col("model_name") == model_name)
    return as_actuals(prices).unionByName(as_forecasts(forecasts))


def expand_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Repeat each row for every watchlist that contains its symbol, salting hot symbols."""
    return fan_out_join(
        get_watchlist_members(watchlist), df, keys=["symbol"], spread_by=["list_id"]
    )


def build_price_timeline(
    prices: DataFrame, forecasts: DataFrame, symbols: Symbols
) -> DataFrame:
    """Return one finite close per watched symbol and date: the actual, else the latest forecast."""
    columns = ["symbol", "ts", "close", "source", "model_name"]
    actuals = as_actuals(prices).filter(is_finite("close")).select(columns)
    predictions = as_forecasts(forecasts, "trained_at").filter(is_finite("close"))
    unmatched = anti_join_history(predictions, actuals, ["symbol", "ts"])
    latest = top_per_group(
        unmatched, ["symbol", "ts"], [F.desc("trained_at"), "model_name"], 1
    )
    return filter_watched_symbols(actuals.unionByName(latest.select(columns)), symbols)


def coverage(
    prices: DataFrame,
    forecasts: DataFrame,
    watchlist: DataFrame,
    run_date: date,
    stale_after_days: int = 7,
) -> DataFrame:
    """Report coverage and the first failed check for each symbol in any of the three tables."""
    list_stats = (
        get_watchlist_members(watchlist)
        .groupBy("symbol")
        .agg(F.count("*").alias("list_count"))
    )
    bar_stats = prices.groupBy("symbol").agg(
        F.count("*").alias("bar_count"), F.max("trade_date").alias("last_bar")
    )
    forecast_stats = forecasts.groupBy("symbol").agg(
        F.count("*").alias("forecast_count"), F.max("ts").alias("last_forecast")
    )
    stale_before = date_literal(run_date - timedelta(days=stale_after_days))
    status = (
        F.when(F.col("list_count") == 0, "unwatched")
        .when(F.col("bar_count") == 0, "no_bars")
        .when(F.col("last_bar") < stale_before, "stale")
        .when(F.col("last_forecast") > F.col("last_bar"), "ok")
        .otherwise("no_forecast")
    )
    return (
        list_stats.join(bar_stats, "symbol", "full")
        .join(forecast_stats, "symbol", "full")
        .fillna(0)
        .select(
            "symbol",
            "list_count",
            "bar_count",
            "forecast_count",
            "last_bar",
            "last_forecast",
        )
        .withColumn("status", status)
    )


def get_top_expected_movers(
    prices: DataFrame,
    forecasts: DataFrame,
    watchlist: DataFrame,
    model_name: str,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` symbols per watchlist by absolute expected return.

    The expected return compares a symbol's furthest-dated prediction with its last close.
    """
    closes = prices.filter(is_usable_price("close")).select(
        "symbol", "trade_date", F.col("close").alias("last_close")
    )
    predictions = forecasts.filter(
        (F.col("model_name") == model_name) & is_finite("predicted_close")
    ).select("symbol", "ts", "predicted_close")
    returns = (
        keep_latest(closes, ["symbol"], "trade_date")
        .join(keep_latest(predictions, ["symbol"], "ts"), "symbol")
        .filter(F.col("ts") > F.col("trade_date"))
        .withColumn(
            "expected_return", F.col("predicted_close") / F.col("last_close") - 1
        )
    )
    list_returns = salted_join(
        get_watchlist_members(watchlist),
        returns,
        keys=["symbol"],
        spread_by=["list_id"],
    )
    order_by = [F.abs("expected_return").desc(), "symbol"]
    return top_per_group(list_returns, ["list_id"], order_by, top_n).select(
        "list_id",
        "rank_no",
        "symbol",
        "last_close",
        "ts",
        "predicted_close",
        "expected_return",
    )
