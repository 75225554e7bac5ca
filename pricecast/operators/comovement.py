"""Correlation of each symbol's returns with the rest of its watchlist."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.dates import date_literal
from pricecast.functions.numeric import is_usable_price
from pricecast.operators.publishing import expand_by_watchlist
from pricecast.operators.skew import salted_join
from pricecast.session import materialize

# A standard deviation of returns below this is floating-point noise around a constant.
_MIN_SPREAD = 1e-9


def compute_watchlist_correlation(
    prices: DataFrame, watchlist: DataFrame, since: date
) -> DataFrame:
    """Compute the ``correlation`` of each symbol's returns with the mean of its watchlist peers.

    Returns are computed between consecutive valid adjusted closes on or after ``since``, and are
    compared with peer returns over the same two dates. ``return_count`` is the number of returns
    with at least one peer. A symbol needs two such returns, and the correlation is null if either
    series is constant. Unlike a pairwise correlation matrix, cost and output size are linear in
    the watchlist size.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    recent = prices.filter(F.col("trade_date") >= date_literal(since))
    returns = recent.filter(is_usable_price("adj_close")).select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(by_date).alias("previous_date"),
        (F.col("adj_close") / F.lag("adj_close").over(by_date) - 1).alias("own"),
    )
    list_returns = expand_by_watchlist(returns.filter(F.isnotnull("own")), watchlist)
    key = ["list_id", "trade_date", "previous_date"]
    totals = list_returns.groupBy(*key).agg(
        F.sum("own").alias("total"), F.count("*").alias("count")
    )
    totals = materialize(totals.filter("count > 1"))

    peer_mean = (F.col("total") - F.col("own")) / (F.col("count") - 1)
    stddevs = F.stddev("own"), F.stddev(peer_mean)
    correlation = F.when(
        F.least(*stddevs) >= _MIN_SPREAD,
        F.covar_samp("own", peer_mean) / stddevs[0] / stddevs[1],
    )
    return (
        salted_join(list_returns, totals, key, spread_by=["symbol"], counts=totals)
        .groupBy("list_id", "symbol")
        .agg(F.count("*").alias("return_count"), correlation.alias("correlation"))
        .filter("return_count > 1")
    )
