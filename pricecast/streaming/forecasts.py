"""Streaming jobs that keep forecasts up to date."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricecast.forecasting import predict
from pricecast.jobs.forecast import fit_watched_symbols, merge_model_runs
from pricecast.operators.bar_loads import get_latest_staged_bars
from pricecast.schemas import MODEL_OUTPUT, STAGED_BARS
from pricecast.session import cached
from pricecast.settings import RunSettings
from pricecast.storage import TableSpec, Warehouse
from pricecast.storage.specs import DELIVERY_ID_COLUMN
from pricecast.streaming.runner import StreamOptions, read_parquet_stream, start

# Unlike the forecasts table, this holds only the latest forecast for each symbol.
CURRENT_FORECASTS = TableSpec(
    layer="model",
    name="current_forecasts",
    columns={
        "symbol": "string",
        "ts": "date",
        "predicted_close": "double",
        "last_date": "date",
        "observations": "bigint",
    },
    key=("symbol", "ts"),
    bucketed_by="symbol",
)


def start_merge(
    warehouse: Warehouse, landing: str, options: StreamOptions
) -> StreamingQuery:
    """Merge model runs as they arrive; rejected runs are recorded and do not stop the stream."""
    stream_df = read_parquet_stream(warehouse.spark, landing, MODEL_OUTPUT, options)
    return start(stream_df, partial(merge_model_runs, warehouse), options)


def rebuild_current_forecasts(warehouse: Warehouse, settings: RunSettings) -> None:
    """Forecast all watched symbols; required before :func:`start_refresh` if settings change."""
    warehouse.prices.recover()
    prices_df = warehouse.prices.read(settings.window_start)
    warehouse.table(CURRENT_FORECASTS).replace(
        _compute_current_forecasts(prices_df, settings)
    )


def start_refresh(
    warehouse: Warehouse,
    settings: RunSettings,
    landing: str,
    options: StreamOptions,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Upsert staged bars as they arrive and recompute forecasts for the affected symbols only.

    A symbol's forecast is deleted if its series can no longer be fitted. If given, ``clock`` is
    called in every micro-batch; when the lookback window shifts, all forecasts are recomputed.
    """
    prices, current_forecasts = warehouse.prices, warehouse.table(CURRENT_FORECASTS)

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal settings
        prices.upsert(
            get_latest_staged_bars(batch_df).withColumnRenamed(
                "load_id", DELIVERY_ID_COLUMN
            ),
            DELIVERY_ID_COLUMN,
        )
        batch_settings = replace(settings, run_ts=clock()) if clock else settings
        if batch_settings.window_start != settings.window_start:
            rebuild_current_forecasts(warehouse, batch_settings)
        else:
            with cached(batch_df.select("symbol").distinct()) as symbols_df:
                history_df = prices.read(batch_settings.window_start, symbols_df)
                current_forecasts.replace_groups(
                    symbols_df, _compute_current_forecasts(history_df, batch_settings)
                )
        settings = batch_settings

    stream_df = read_parquet_stream(warehouse.spark, landing, STAGED_BARS, options)
    return start(stream_df, process_batch, options)


def _compute_current_forecasts(
    prices_df: DataFrame, settings: RunSettings
) -> DataFrame:
    predictions_df = predict(fit_watched_symbols(prices_df, settings), settings.horizon)
    renamed_df = predictions_df.withColumnsRenamed(
        {"series": "symbol", "forecast": "predicted_close"}
    )
    return renamed_df.select(*CURRENT_FORECASTS.columns)
