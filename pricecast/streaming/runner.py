"""Read a landing directory as a stream and process it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricecast.schemas import Columns, to_ddl


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger options for a streaming job.

    Attributes:
        checkpoint: checkpoint directory on shared storage; a restarted job resumes from it.
        interval: trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available files and stops.
        max_files: maximum number of files per micro-batch. Set it only if no download or model
            run spans multiple files, since each must be processed in a single micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    max_files: int | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, options: StreamOptions
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if options.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    # By default Spark ignores files a week older than the newest, which could drop late arrivals.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch; an interrupted batch is reprocessed on restart."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )
