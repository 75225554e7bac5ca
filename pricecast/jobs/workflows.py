"""Workflows that run jobs in dependency order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting import predict
from pricecast.forecasting.panel import is_trainable
from pricecast.jobs.forecast import (
    fit_watched_symbols,
    forecast_rows,
    refresh_forecasts,
)
from pricecast.jobs.ingest import ingest_downloads
from pricecast.jobs.publish import build_final_rows, publish_final
from pricecast.jobs.report import JobReport
from pricecast.operators.merging import upsert
from pricecast.schemas import FORECAST_KEY
from pricecast.settings import RunSettings
from pricecast.storage import Warehouse
from pricecast.storage.specs import CORE_TABLES


def prepare(warehouse: Warehouse) -> JobReport:
    """Create any missing core tables and recover them from interrupted runs."""
    warehouse.set_up()
    for spec in CORE_TABLES:
        warehouse.table(spec).recover()
    return JobReport.done("set_up", 0)


def forecast_and_publish(
    warehouse: Warehouse, settings: RunSettings, prices: DataFrame | None = None
) -> list[JobReport]:
    """Refresh the forecasts and rebuild the final table, from the price table or from ``prices``.

    If the forecast is skipped, so is the rebuild, and consumers keep the last complete result.
    """
    if prices is None:
        prices = warehouse.prices.read()
        training_prices = warehouse.prices.read(settings.window_start)
    else:
        training_prices = prices
    forecast_report = refresh_forecasts(warehouse, training_prices, settings)
    if forecast_report.was_skipped:
        return [forecast_report, JobReport.skipped("publish", "no new forecasts")]
    forecasts = warehouse.forecasts.read()
    publish_report = publish_final(
        warehouse,
        prices,
        forecasts,
        settings.symbols,
        settings.model_name,
        settings.run_ts,
    )
    return [forecast_report, publish_report]


def run_day(
    warehouse: Warehouse,
    settings: RunSettings,
    downloads_path: str,
    runs: str | None = None,
) -> list[JobReport]:
    """Run setup, ingest, forecast and publish, returning one report per stage.

    ``downloads_path`` and ``runs`` are passed to :func:`~pricecast.jobs.ingest.ingest_downloads`.
    With a run log, all fetched symbols are loaded, including unwatched ones. Every stage is
    idempotent, so an interrupted run can be retried with the same settings.
    """
    setup_report = prepare(warehouse)
    ingest_report = ingest_downloads(
        warehouse,
        downloads_path,
        runs,
        symbols=None if runs else settings.symbols,
        lookback_days=settings.lookback_days,
        run_ts=settings.run_ts,
    )
    return [setup_report, ingest_report, *forecast_and_publish(warehouse, settings)]


def preview_final(
    prices: DataFrame, forecasts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Dry-run :func:`forecast_and_publish` as a single lazy plan, for testing settings.

    The result is empty if the run would be skipped, and raises on evaluation if it would abort.
    """
    model = fit_watched_symbols(prices, settings)
    should_abort = F.lit(settings.on_error == "abort") & F.bool_or(~is_trainable())
    fit_error = F.raise_error("some series cannot be fitted")
    should_publish = model.agg(
        F.when(should_abort, fit_error).otherwise(F.bool_or(is_trainable()))
    )
    new_forecasts = forecast_rows(predict(model, settings.horizon), settings)
    merged = upsert(forecasts, new_forecasts, FORECAST_KEY)
    final_df = build_final_rows(
        prices, merged, settings.symbols, settings.model_name, settings.run_ts
    )
    return final_df.filter(should_publish.scalar())
