"""Sorted exports of bars for consumers outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.operators.bar_loads import replace_nan_prices
from pricecast.schemas import BAR_KEY, BARS, MEASURES
from pricecast.session import get_shuffle_partitions
from pricecast.sources.datasets import read_with_schema

EXPORT_COLUMNS = ("trade_date", "symbol", *MEASURES)

# Spark pads part numbers to five digits; beyond that, file name order no longer matches row order.
MAX_FILES = 100_000


def export_bars(bars: DataFrame, export_dir: str) -> None:
    """Write bars as Parquet files that are globally sorted by key when read in file name order.

    NaN is written as null. To prevent overwrites, ``export_dir`` must not already exist.
    """
    export_df = replace_nan_prices(bars).select(*EXPORT_COLUMNS)
    if get_shuffle_partitions(bars.sparkSession) > MAX_FILES:
        partitioned_df = export_df.repartitionByRange(MAX_FILES, *BAR_KEY)
    else:
        partitioned_df = export_df.repartitionByRange(*BAR_KEY)
    partitioned_df.sortWithinPartitions(*BAR_KEY).write.option(
        "maxRecordsPerFile", 0
    ).parquet(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export and add ``row_no``, a 1-based global row number.

    The row number is derived from the row's index in its file plus the row counts of preceding
    files. Only those counts, at most ``MAX_FILES`` rows, are sorted in one task and broadcast.
    """
    export_df = read_with_schema(spark, export_dir, BARS).select(
        *EXPORT_COLUMNS, "_metadata.file_name", "_metadata.row_index"
    )
    file_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets = (
        export_df.groupBy("file_name")
        .count()
        .select("file_name", file_offset.alias("offset"))
    )
    row_no = F.col("offset") + F.col("row_index") + 1
    return export_df.join(F.broadcast(offsets), "file_name").select(
        row_no.alias("row_no"), *EXPORT_COLUMNS
    )
