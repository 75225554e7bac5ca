"""Streaming jobs that monitor loads and score predictions as data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.forecasting.evaluation import daily_scores
from pricecast.functions.numeric import is_finite
from pricecast.operators.merging import keep_latest
from pricecast.operators.model_runs import normalize_model_output
from pricecast.schemas import BAR_KEY, LOADED_CLOSES, MODEL_OUTPUT, STAGED_BARS
from pricecast.storage import TableSpec, Warehouse
from pricecast.streaming.runner import StreamOptions, read_parquet_stream, start

OLD_AFTER_DAYS = 7

LOAD_COUNTS = TableSpec(
    layer="analytics",
    name="load_tallies",
    columns={
        "hour_start": "timestamp_ntz",
        "load_id": "bigint",
        "symbol": "string",
        "bar_count": "bigint",
        "old_bars": "bigint",
        "newest_date": "date",
        "dates": "array<date>",
    },
    key=("hour_start", "load_id", "symbol"),
    dated_by="hour_start",
    period="day",
)
SCORED_PREDICTIONS = TableSpec(
    "model", "scored_predictions", MODEL_OUTPUT, key=tuple(MODEL_OUTPUT), dated_by="ts"
)
SCORED_ACTUALS = TableSpec(
    "model",
    "scored_actuals",
    LOADED_CLOSES,
    BAR_KEY,
    dated_by="trade_date",
    bucketed_by="symbol",
)
DAILY_SCORES = TableSpec(
    layer="analytics",
    name="daily_scores",
    columns={
        "model_name": "string",
        "ts": "date",
        "pair_count": "bigint",
        "mae": "double",
        "mape": "double",
    },
    key=("model_name", "ts"),
    dated_by="ts",
)


def start_load_monitor(
    warehouse: Warehouse, landing: str, options: StreamOptions
) -> StreamingQuery:
    """Count staged bars per hour, load and symbol, for :func:`hourly_loads`.

    Each row stores its set of trade dates, which deduplicates bars however far apart they arrive.
    The sets are kept in the table rather than in streaming state, so a micro-batch reads only the
    affected days, and old days can be deleted as in any other table.
    """
    table = warehouse.table(LOAD_COUNTS)
    hour_start = F.window("load_ts", "1 hour").start.alias("hour_start")
    old_dates = F.filter(
        "dates", lambda day: F.datediff("hour_start", day) > OLD_AFTER_DAYS
    )
    metrics = {
        "bar_count": F.size("dates"),
        "old_bars": F.size(old_dates),
        "newest_date": F.array_max("dates"),
    }

    def process_batch(batch_df: DataFrame) -> None:
        table.recover()
        bars_df = batch_df.select(hour_start, "load_id", *BAR_KEY)
        existing_df = table.read(groups=bars_df.select(*LOAD_COUNTS.key).distinct())
        merged_df = (
            existing_df.select(*LOAD_COUNTS.key, F.explode("dates").alias("trade_date"))
            .unionByName(bars_df)
            .groupBy(*LOAD_COUNTS.key)
            .agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
        )
        table.upsert(merged_df.withColumns(metrics))

    stream_df = read_parquet_stream(warehouse.spark, landing, STAGED_BARS, options)
    return start(stream_df, process_batch, options)


def hourly_loads(warehouse: Warehouse) -> DataFrame:
    """Return exact bar, load, symbol and old-bar counts and the latest trade date per hour."""
    return (
        warehouse.table(LOAD_COUNTS)
        .read()
        .groupBy("hour_start")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            F.count_distinct("load_id").alias("load_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("old_bars").alias("old_bars"),
            F.max("newest_date").alias("newest_date"),
        )
    )


def start_scoring(
    warehouse: Warehouse, output_landing: str, bars_landing: str, options: StreamOptions
) -> StreamingQuery:
    """Update the ``daily_scores`` table as model output and actual bars arrive, in any order.

    A stream-stream join would match each prediction with every version of its actual and could
    not retract a score. Instead, both sides are persisted and the dates affected by a micro-batch
    are rescored. A single query reads both directories, which keeps their progress in sync.
    """
    predictions, actuals, scores = map(
        warehouse.table, (SCORED_PREDICTIONS, SCORED_ACTUALS, DAILY_SCORES)
    )

    def process_batch(batch_df: DataFrame) -> None:
        output_df = (
            batch_df.select(*MODEL_OUTPUT)
            .dropna()
            .filter(is_finite("forecast"))
            .distinct()
        )
        closes_df = batch_df.select(*LOADED_CLOSES).dropna(subset="load_id")
        predictions.insert_missing(output_df)
        actuals.upsert(keep_latest(closes_df, BAR_KEY, "load_id"), "load_id")
        affected_dates_df = batch_df.select(
            F.coalesce("trade_date", F.col("ts").cast("date")).alias("ts")
        )
        if days := [row.ts for row in affected_dates_df.dropna().distinct().collect()]:
            new_scores_df = daily_scores(
                normalize_model_output(predictions.on_days(days)), actuals.on_days(days)
            )
            scores.replace_groups(affected_dates_df.distinct(), new_scores_df)

    spark = warehouse.spark
    stream_df = read_parquet_stream(
        spark, output_landing, MODEL_OUTPUT, options
    ).unionByName(
        read_parquet_stream(spark, bars_landing, LOADED_CLOSES, options),
        allowMissingColumns=True,
    )
    return start(stream_df, process_batch, options)
