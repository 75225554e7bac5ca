"""Streaming jobs that load quotes and bars into the price, final and latest-bar tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.dates import timestamp_literal
from pricecast.functions.numeric import is_finite
from pricecast.operators.cleaning import get_latest_bars
from pricecast.operators.merging import keep_latest, top_per_group
from pricecast.operators.publishing import as_actuals
from pricecast.operators.watchlists import filter_watched_symbols
from pricecast.schemas import BAR_KEY, LOADED_CLOSES, QUOTE_ROWS, STAGED_BARS
from pricecast.session import cached
from pricecast.settings import Symbols, run_time
from pricecast.storage import TableSpec, Warehouse
from pricecast.storage.specs import DELIVERY_ID_COLUMN
from pricecast.streaming.runner import StreamOptions, read_parquet_stream, start

LAST_TWO_BARS = TableSpec(
    "analytics", "last_two_bars", LOADED_CLOSES, key=BAR_KEY, bucketed_by="symbol"
)


def start_ingest(
    warehouse: Warehouse, landing: str, options: StreamOptions
) -> StreamingQuery:
    """Clean and upsert downloads as they arrive; late data never overwrites a newer correction."""
    prices = warehouse.prices

    def process_batch(batch_df: DataFrame) -> None:
        bars_df = get_latest_bars(batch_df).withColumnRenamed(
            "batch_id", DELIVERY_ID_COLUMN
        )
        prices.upsert(
            bars_df.withColumn("load_ts", timestamp_literal(run_time())),
            DELIVERY_ID_COLUMN,
        )

    stream_df = read_parquet_stream(warehouse.spark, landing, QUOTE_ROWS, options)
    return start(stream_df, process_batch, options)


def start_publish(
    warehouse: Warehouse, symbols: Symbols, landing: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert staged closes for the watched symbols into the final table between rebuilds."""
    final_table = warehouse.final

    def process_batch(batch_df: DataFrame) -> None:
        bars_df = filter_watched_symbols(
            keep_latest(batch_df, BAR_KEY, "load_id"), symbols
        )
        actuals_df = as_actuals(bars_df, "load_ts", "load_id").withColumnRenamed(
            "load_id", DELIVERY_ID_COLUMN
        )
        final_table.upsert(actuals_df, DELIVERY_ID_COLUMN)

    stream_df = read_parquet_stream(warehouse.spark, landing, STAGED_BARS, options)
    return start(stream_df, process_batch, options)


def start_latest_bars(
    warehouse: Warehouse, landing: str, options: StreamOptions
) -> StreamingQuery:
    """Track each symbol's two latest finite closes, for :func:`latest_bars`.

    Dates older than the latest two can never affect the result, so the state is bounded at two
    rows per symbol however long the stream runs.
    """
    table = warehouse.table(LAST_TWO_BARS)

    def process_batch(batch_df: DataFrame) -> None:
        table.recover()
        with cached(batch_df.select("symbol").distinct()) as symbols_df:
            existing_df = table.read(groups=symbols_df)
            table.replace_groups(
                symbols_df, _get_last_two_closes(existing_df.unionByName(batch_df))
            )

    stream_df = read_parquet_stream(warehouse.spark, landing, STAGED_BARS, options)
    return start(
        stream_df.filter(is_finite("close")).select(*LOADED_CLOSES),
        process_batch,
        options,
    )


def latest_bars(warehouse: Warehouse) -> DataFrame:
    """Get each symbol's latest close and its return relative to the previous close."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    previous_close = F.col("previous_close")
    return (
        warehouse.table(LAST_TWO_BARS)
        .read()
        .withColumn("previous_close", F.lead("close").over(newest_first))
        .withColumn("is_latest", F.row_number().over(newest_first) == 1)
        .filter("is_latest")
        .select(*LOADED_CLOSES, previous_close)
        .withColumn(
            "day_return",
            F.when(previous_close > 0, F.col("close") / previous_close - 1),
        )
    )


def _get_last_two_closes(closes_df: DataFrame) -> DataFrame:
    deduplicated_df = keep_latest(closes_df, BAR_KEY, "load_id")
    return top_per_group(deduplicated_df, ["symbol"], [F.desc("trade_date")], count=2)
