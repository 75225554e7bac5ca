"""Job subcommands. Each function's docstring is used as its help text."""

from collections.abc import Callable
from typing import NamedTuple

from pricecast import schemas
from pricecast.cli.options import (
    LOOKBACK_OPTIONS,
    MODEL_OPTIONS,
    STREAM_OPTIONS,
    SYMBOL_OPTIONS,
    WINDOW_OPTIONS,
    Run,
)
from pricecast.forecasting import predict
from pricecast.jobs import forecast, ingest, maintenance, publish, workflows
from pricecast.jobs.report import JobReport
from pricecast.operators.refetching import fetch_plan
from pricecast.settings import run_time
from pricecast.sources.exports import export_bars
from pricecast.sources.quote_files import read_wide_files
from pricecast.streaming import forecasts as forecast_streams
from pricecast.streaming import monitoring
from pricecast.streaming import prices as price_streams

Job = Callable[[Run], list[JobReport] | None]


class Command(NamedTuple):
    """A job and the options that it takes."""

    job: Job
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = Command(job, options)
        return job

    return register


@_register_command("setup")
def _setup(run: Run) -> None:
    """Create any missing layers and tables."""
    run.warehouse.set_up()


@_register_command("daily", "--input", "--runs", *WINDOW_OPTIONS, *MODEL_OPTIONS)
def _daily(run: Run) -> list[JobReport]:
    """Set up, ingest, forecast and publish."""
    return workflows.run_day(run.warehouse, run.settings, run.args.input, run.args.runs)


@_register_command(
    "ingest", "--input", "--runs", "--replace", "--date-format", *WINDOW_OPTIONS
)
def _ingest(run: Run) -> list[JobReport]:
    """Clean long-format downloads and load them into the price table."""
    has_symbol_filter = run.args.symbols is not None or run.args.watchlist is not None
    report = ingest.ingest_downloads(
        run.warehouse,
        run.args.input,
        run.args.runs,
        symbols=run.settings.symbols if has_symbol_filter else None,
        lookback_days=run.settings.lookback_days,
        run_ts=run.settings.run_ts,
        replace=run.args.replace,
        date_format=run.args.date_format,
    )
    return [report]


@_register_command(
    "ingest-files",
    "--input",
    "--file-type",
    "--date-format",
    "--quarantine",
    "--all",
    *WINDOW_OPTIONS,
)
def _ingest_files(run: Run) -> list[JobReport]:
    """Clean CSV or JSON Lines quote files and load them into the price table."""
    report = ingest.ingest_files(
        run.warehouse,
        run.args.input,
        run.args.quarantine,
        file_type=run.args.file_type,
        date_format=run.args.date_format,
        run_ts=run.settings.run_ts,
        within=None if run.args.all else run.settings,
    )
    return [report]


@_register_command(
    "ingest-wide",
    "--input",
    "--date-column",
    "--date-format",
    "--symbols",
    *LOOKBACK_OPTIONS,
)
def _ingest_wide(run: Run) -> list[JobReport]:
    """Unpivot and load wide Parquet files with one column per symbol and measure."""
    wide_df = read_wide_files(
        run.spark, run.args.input, run.args.date_column, run.args.date_format
    )
    return [ingest.ingest_wide_table(run.warehouse, wide_df, run.settings)]


@_register_command("ingest-frames", "--input")
def _ingest_frames(run: Run) -> list[JobReport]:
    """Reshape and load downloads that each contain their own header and body."""
    return [ingest.ingest_frames(run.warehouse, run.read_input(schemas.QUOTE_FRAMES))]


@_register_command("quarantine", "--input")
def _quarantine(run: Run) -> list[JobReport]:
    """Quarantine the long-format quotes dropped during cleaning, with the rejection reason."""
    return [ingest.quarantine_quotes(run.warehouse, run.read_input(schemas.QUOTE_ROWS))]


@_register_command("upsert", "--input")
def _upsert(run: Run) -> list[JobReport]:
    """Upsert staged, typed bars into the price table."""
    return [ingest.upsert_staged(run.warehouse, run.read_input(schemas.STAGED_BARS))]


@_register_command("add-missing", "--input")
def _add_missing(run: Run) -> list[JobReport]:
    """Insert staged bars missing from the price table, leaving existing bars unchanged."""
    return [
        maintenance.backfill_bars(run.warehouse, run.read_input(schemas.STAGED_BARS))
    ]


@_register_command("restate", "--input", "--run-ts")
def _restate(run: Run) -> list[JobReport]:
    """Restate the stored adjusted closes for dividends and splits detected in staged bars."""
    staged_df = run.read_input(schemas.STAGED_BARS)
    return [maintenance.restate_adjusted(run.warehouse, staged_df, run.settings.run_ts)]


@_register_command("withdraw", "--input")
def _withdraw(run: Run) -> list[JobReport]:
    """Delete bars that match the input on symbol and date."""
    return [maintenance.withdraw_bars(run.warehouse, run.read_input(schemas.BARS))]


@_register_command("expire", *LOOKBACK_OPTIONS)
def _expire(run: Run) -> list[JobReport]:
    """Delete bars older than the lookback window."""
    stats_df = maintenance.expire_bars(run.warehouse, run.settings.window_start)
    rows_removed, rows_kept = (
        stats_df.groupBy().sum("rows_removed", "rows_kept").fillna(0).first()
    )
    return [JobReport.done("expire", 0, rows_kept, f"{rows_removed} bars removed")]


@_register_command("compact")
def _compact(run: Run) -> list[JobReport]:
    """Compact small files in the price table."""
    return [maintenance.compact_prices(run.warehouse)]


@_register_command("recover")
def _recover(run: Run) -> None:
    """Recover incomplete writes from interrupted jobs; no other job may be running."""
    run.warehouse.recover()


@_register_command("export", "--output")
def _export(run: Run) -> None:
    """Write all bars to files sorted by symbol and date."""
    export_bars(run.warehouse.prices.read(), run.args.output)


@_register_command("fetch-plan", "--output", "--holidays", *WINDOW_OPTIONS)
def _fetch_plan(run: Run) -> None:
    """Write the date ranges to download next for the watchlist symbols."""
    prices = run.warehouse.prices.read(run.settings.window_start)
    fetch_plan(prices, run.settings, holidays=run.args.holidays).write.parquet(
        run.args.output
    )


@_register_command("forecast", *WINDOW_OPTIONS, *MODEL_OPTIONS)
def _forecast(run: Run) -> list[JobReport]:
    """Train, predict and merge the forecasts, then rebuild the final table."""
    return workflows.forecast_and_publish(run.warehouse, run.settings)


@_register_command("predict", "--output", "--model", "--horizon")
def _predict(run: Run) -> None:
    """Write a stored model's predictions for any horizon, without reading prices."""
    model = forecast.load_model(run.warehouse, run.settings.model)
    predictions = predict(model, run.settings.horizon)
    predictions.select("series", "ts", "forecast", "model_name").write.parquet(
        run.args.output
    )


@_register_command("backfill", "--first-run", *WINDOW_OPTIONS, "--horizon")
def _backfill(run: Run) -> list[JobReport]:
    """Backfill the forecast table by simulating daily drift runs up to the run time."""
    prices = run.warehouse.prices.read()
    return [
        forecast.backfill_forecasts(
            run.warehouse, prices, run.settings, run.args.first_run
        )
    ]


@_register_command("merge", "--input")
def _merge(run: Run) -> list[JobReport]:
    """Merge model runs from an external service into the forecast table."""
    return [
        forecast.merge_model_runs(run.warehouse, run.read_input(schemas.MODEL_OUTPUT))
    ]


@_register_command("publish", *SYMBOL_OPTIONS, "--run-ts", "--model-name")
def _publish(run: Run) -> list[JobReport]:
    """Rebuild the final table from the stored prices and forecasts."""
    warehouse, settings = run.warehouse, run.settings
    inputs = warehouse.prices.read(), warehouse.forecasts.read(), settings.symbols
    return [
        publish.publish_final(warehouse, *inputs, run.args.model_name, settings.run_ts)
    ]


@_register_command("publish-lists", "--input", "--model-name")
def _publish_lists(run: Run) -> list[JobReport]:
    """Rebuild the per-watchlist table for the input watchlists."""
    warehouse = run.warehouse
    inputs = (
        warehouse.prices.read(),
        warehouse.forecasts.read(),
        run.read_input(schemas.WATCHLIST),
    )
    return [publish.publish_per_watchlist(warehouse, *inputs, run.args.model_name)]


@_register_command("stream-ingest", *STREAM_OPTIONS)
def _stream_ingest(run: Run) -> None:
    """Load long-format downloads as they arrive."""
    price_streams.start_ingest(
        run.warehouse, run.args.input, run.stream_options
    ).awaitTermination()


@_register_command("stream-merge", *STREAM_OPTIONS)
def _stream_merge(run: Run) -> None:
    """Merge model runs as they arrive."""
    query = forecast_streams.start_merge(
        run.warehouse, run.args.input, run.stream_options
    )
    query.awaitTermination()


@_register_command(
    "stream-forecast", *STREAM_OPTIONS, *WINDOW_OPTIONS, "--horizon", "--method"
)
def _stream_forecast(run: Run) -> None:
    """Load staged bars as they arrive and refresh the current_forecasts table."""
    warehouse, settings = run.warehouse, run.settings
    clock = None if run.args.run_ts else run_time
    forecast_streams.rebuild_current_forecasts(warehouse, settings)
    stream_args = run.args.input, run.stream_options
    forecast_streams.start_refresh(
        warehouse, settings, *stream_args, clock
    ).awaitTermination()


@_register_command("stream-publish", *STREAM_OPTIONS, *SYMBOL_OPTIONS)
def _stream_publish(run: Run) -> None:
    """Update the final table as staged bars arrive."""
    symbols = run.settings.symbols
    query = price_streams.start_publish(
        run.warehouse, symbols, run.args.input, run.stream_options
    )
    query.awaitTermination()


@_register_command("stream-latest", *STREAM_OPTIONS)
def _stream_latest(run: Run) -> None:
    """Maintain each symbol's two latest closes in the last_two_bars table."""
    query = price_streams.start_latest_bars(
        run.warehouse, run.args.input, run.stream_options
    )
    query.awaitTermination()


@_register_command("stream-monitor", *STREAM_OPTIONS)
def _stream_monitor(run: Run) -> None:
    """Write hourly counts of staged bars to the load_tallies table."""
    query = monitoring.start_load_monitor(
        run.warehouse, run.args.input, run.stream_options
    )
    query.awaitTermination()


@_register_command("stream-score", *STREAM_OPTIONS, "--bars")
def _stream_score(run: Run) -> None:
    """Score model runs against staged bars as both arrive, writing to the daily_scores table."""
    input_paths = run.args.input, run.args.bars
    monitoring.start_scoring(
        run.warehouse, *input_paths, run.stream_options
    ).awaitTermination()
