"""Replay archived deliveries through a streaming job to backfill its tables or test it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.session import new_scratch_path, get_shuffle_partitions
from pricecast.storage import files
from pricecast.streaming.runner import StreamOptions


def replay(
    start_job: Callable[..., StreamingQuery],
    *archives: tuple[DataFrame, str],
    waves: int = 3,
) -> None:
    """Replay all archived rows in waves, restarting the job from its checkpoint between them.

    Each archive is a DataFrame and the name of its delivery ID column. A delivery is written to a
    single file and assigned to a wave by hash, so deliveries often arrive out of order.
    ``start_job`` is called with one landing directory per archive, then the stream options.
    """
    spark = archives[0][0].sparkSession
    root = new_scratch_path(spark, "replay")
    landing_dirs = [f"{root}/landing-{index}" for index in range(len(archives))]
    for (df, delivery_id_col), landing_dir in zip(archives, landing_dirs, strict=True):
        # A single write partitioned by wave would sort the whole archive and spill if it is large.
        for wave in range(waves):
            wave_df = df.filter(
                F.pmod(F.xxhash64(delivery_id_col), F.lit(waves)) == wave
            )
            if not wave_df.isEmpty():
                writer = wave_df.repartition(
                    get_shuffle_partitions(spark), delivery_id_col
                ).write
                writer.option("maxRecordsPerFile", 0).parquet(
                    f"{landing_dir}-waiting/wave={wave}"
                )
        files.make_dirs(spark, landing_dir)

    options = StreamOptions(checkpoint=f"{root}/progress")
    for wave in range(waves):
        for landing_dir in landing_dirs:
            pending_dir = f"{landing_dir}-waiting/wave={wave}"
            if files.exists(spark, pending_dir):
                files.move(spark, pending_dir, f"{landing_dir}/wave-{wave}")
        start_job(*landing_dirs, options).awaitTermination()
