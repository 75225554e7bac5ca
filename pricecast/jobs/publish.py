"""Rebuild the published tables used by downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame

from pricecast.functions.dates import timestamp_literal
from pricecast.jobs.report import JobReport
from pricecast.operators.publishing import (
    union_actuals_and_forecasts,
    expand_by_watchlist,
)
from pricecast.operators.watchlists import filter_watched_symbols
from pricecast.settings import Symbols, run_time
from pricecast.storage import Warehouse
from pricecast.storage.specs import FINAL_PER_WATCHLIST


def build_final_rows(
    prices: DataFrame,
    forecasts: DataFrame,
    symbols: Symbols,
    model_name: str | None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Build the final table rows from the watched symbols' closes and one model's predictions."""
    final_df = filter_watched_symbols(
        union_actuals_and_forecasts(prices, forecasts, model_name), symbols
    )
    return final_df.withColumn("load_ts", timestamp_literal(run_time(run_ts)))


def publish_final(
    warehouse: Warehouse,
    prices: DataFrame,
    forecasts: DataFrame,
    symbols: Symbols,
    model_name: str | None,
    run_ts: datetime | None = None,
) -> JobReport:
    """Overwrite the final table with :func:`build_final_rows`, dropping unwatched symbols.

    The table key allows one forecast per symbol and date. If ``model_name`` is ``None`` and models
    overlap, the rebuild raises ``ConstraintError`` and the table is left unchanged.
    """
    audit = warehouse.final.replace(
        build_final_rows(prices, forecasts, symbols, model_name, run_ts)
    )
    return JobReport.done("publish", audit.rows, table_rows=audit.rows)


def publish_per_watchlist(
    warehouse: Warehouse,
    prices: DataFrame,
    forecasts: DataFrame,
    watchlist: DataFrame,
    model_name: str,
) -> JobReport:
    """Overwrite the per-watchlist table of closes and predictions."""
    per_watchlist_df = expand_by_watchlist(
        union_actuals_and_forecasts(prices, forecasts, model_name), watchlist
    )
    audit = warehouse.table(FINAL_PER_WATCHLIST).replace(per_watchlist_df)
    return JobReport.done("publish_per_watchlist", audit.rows, table_rows=audit.rows)
