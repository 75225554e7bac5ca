"""Train, save and apply models, and merge predictions into the forecast table."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting import fit, predict, price_panel
from pricecast.forecasting.model import AGGREGATE_METHODS
from pricecast.forecasting.regression import LinearModel
from pricecast.forecasting.replay import replay_drift
from pricecast.functions.dates import date_literal, timestamp_literal
from pricecast.jobs.report import JobReport
from pricecast.operators import model_runs
from pricecast.operators.watchlists import filter_watched_symbols
from pricecast.session import cached
from pricecast.settings import RunSettings
from pricecast.storage import TableSpec, Warehouse
from pricecast.storage.specs import (
    DELIVERY_ID_COLUMN,
    REJECTED_RUNS,
    build_series_model_spec,
    build_pooled_model_spec,
)

logger = logging.getLogger(__name__)


class BadSeriesError(ValueError):
    """A run that may not skip series met some that cannot be fitted."""


def training_panel(prices: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the target values of the watched symbols since the start of the lookback window."""
    watched_prices = filter_watched_symbols(prices, settings.symbols)
    return price_panel(watched_prices, settings.window_start, settings.target)


def fit_watched_symbols(prices: DataFrame, settings: RunSettings) -> DataFrame:
    """Fit a model to the :func:`training_panel` of ``prices`` using the configured method.

    A symbols DataFrame may be too large to broadcast, in which case joining it would shuffle every
    price row. For methods that otherwise avoid that shuffle, the join is applied after fitting.
    """
    if settings.method in AGGREGATE_METHODS and isinstance(settings.symbols, DataFrame):
        panel = price_panel(prices, settings.window_start, settings.target)
        return filter_watched_symbols(
            fit(panel, settings.method, keyed=True), settings.symbols, "series"
        )
    return fit(
        training_panel(prices, settings), settings.method, settings.horizon, keyed=True
    )


def save_model(
    warehouse: Warehouse,
    name: str,
    model: DataFrame,
    lookback_days: int | None,
    trained_at: datetime,
    target: str = "close",
) -> None:
    """Save a fitted model, overwriting any of the same name; no lookback means full history."""
    model_with_metadata = model.withColumns(
        {
            "target": F.lit(target),
            "lookback_days": F.lit(lookback_days),
            "trained_at": timestamp_literal(trained_at),
        }
    )
    warehouse.table(
        build_series_model_spec(name, dict(model.dtypes)["series"])
    ).replace(model_with_metadata)


def load_model(
    warehouse: Warehouse, name: str, series_type: str = "string"
) -> DataFrame:
    """Load the model saved as ``name`` for use with :func:`pricecast.forecasting.predict`."""
    return _load_model(warehouse, build_series_model_spec(name, series_type))


def train_model(
    warehouse: Warehouse,
    name: str,
    prices: DataFrame,
    method: str,
    lookback_days: int | None,
    run_ts: datetime,
) -> None:
    """Fit and save a per-symbol model on the last ``lookback_days`` of closes (all if ``None``)."""
    start_date = (
        None if lookback_days is None else run_ts.date() - timedelta(days=lookback_days)
    )
    model = fit(price_panel(prices, start_date), method, keyed=True)
    save_model(warehouse, name, model, lookback_days, run_ts)


def save_weights(warehouse: Warehouse, name: str, weights: LinearModel) -> None:
    """Save a pooled model shared by all series, overwriting any of the same name."""
    warehouse.table(build_pooled_model_spec(name)).replace(
        weights.to_frame(warehouse.spark)
    )


def load_weights(warehouse: Warehouse, name: str) -> LinearModel:
    """Load the pooled model saved as ``name``."""
    return LinearModel.from_frame(_load_model(warehouse, build_pooled_model_spec(name)))


def forecast_rows(
    predictions: DataFrame, settings: RunSettings, trained_at: Column | None = None
) -> DataFrame:
    """Map predictions to the forecast table schema; ``trained_at`` defaults to the run time."""
    trained_at = (
        timestamp_literal(settings.run_ts) if trained_at is None else trained_at
    )
    return predictions.select(
        F.col("series").alias("symbol"),
        "ts",
        F.lit(settings.model_name).alias("model_name"),
        F.col("forecast").alias("predicted_close"),
        trained_at.alias("trained_at"),
        F.lit(settings.horizon).alias("horizon_d"),
        trained_at.alias("load_ts"),
    )


def refresh_forecasts(
    warehouse: Warehouse, prices: DataFrame, settings: RunSettings
) -> JobReport:
    """Run the daily forecast: train on ``prices``, save the model and upsert its predictions.

    Each prediction overwrites the same model's previous one for that date; rows are never deleted.
    If there is no training data or no series can be fitted, the run is skipped and both the model
    and the table are left unchanged.
    """
    table = warehouse.forecasts
    with cached(fit_watched_symbols(prices, settings)) as model:
        failure_counts = dict(model.groupBy("status").count().collect())
        fitted_count = failure_counts.pop("ok", 0)
        if failure_counts and settings.on_error == "abort":
            raise BadSeriesError(f"some series cannot be fitted: {failure_counts}")
        if not fitted_count:
            reason = "no series can be fitted" if failure_counts else "no training rows"
            return JobReport.skipped("forecast", reason)
        metadata = settings.lookback_days, settings.run_ts, settings.target
        save_model(warehouse, settings.model, model, *metadata)
    predictions = predict(load_model(warehouse, settings.model), settings.horizon)
    audit = table.upsert(forecast_rows(predictions, settings))
    note = f"skipped series: {failure_counts}" if failure_counts else ""
    return JobReport.done("forecast", audit.rows, note=note)


def backfill_forecasts(
    warehouse: Warehouse, prices: DataFrame, settings: RunSettings, start_date: date
) -> JobReport:
    """Backfill forecasts by replaying daily drift runs from ``start_date`` through the run date.

    A prediction never overwrites one trained later, so a backfill can safely be split into chunks,
    rerun, or run after the daily job.
    """
    if settings.method != "drift":
        raise ValueError(
            f"only the drift method can be backfilled, not {settings.method!r}"
        )
    end_date = settings.run_ts.date()
    panel = price_panel(filter_watched_symbols(prices, settings.symbols))
    predictions = replay_drift(
        panel, start_date, end_date, settings.lookback_days, settings.horizon
    )
    run_offset = F.make_dt_interval(F.datediff(date_literal(end_date), "run_date"))
    forecasts = forecast_rows(
        predictions, settings, timestamp_literal(settings.run_ts) - run_offset
    )
    audit = warehouse.forecasts.upsert(forecasts, newer_by="trained_at")
    return JobReport.done("backfill_forecasts", audit.rows)


def merge_model_runs(warehouse: Warehouse, output: DataFrame) -> JobReport:
    """Merge an external service's runs into the forecast table, all-or-nothing per run.

    Rejected runs are written to ``rejected_runs`` with their validation errors. A run never
    overwrites rows from a later run, regardless of merge order.
    """
    table = warehouse.forecasts
    with cached(model_runs.rejected_runs(output)) as rejected:
        rejected_count = warehouse.table(REJECTED_RUNS).insert_missing(rejected).rows
        accepted = model_runs.get_accepted_forecasts(output, rejected)
        audit = table.upsert(
            accepted.withColumnRenamed("run_id", DELIVERY_ID_COLUMN), DELIVERY_ID_COLUMN
        )
    note = f"{rejected_count} runs rejected" if rejected_count else ""
    if note:
        logger.warning("%s; see %s", note, warehouse.table(REJECTED_RUNS).name)
    return JobReport.done("merge_model_runs", audit.rows, note=note)


def _load_model(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    if not warehouse.has(spec):
        raise LookupError(f"no {spec.name} is stored in {warehouse.location}")
    return warehouse.table(spec).read()
