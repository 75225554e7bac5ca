"""Materialized intermediate tables that tolerate executor loss, and salted joins for hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricecast.session import new_scratch_path, get_shuffle_partitions
from pricecast.storage import files

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """A table written by :func:`materialize`, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the backing files before the application exits. ``rows`` becomes unreadable."""
        fs, hadoop_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``rows`` to a new folder under ``spark.checkpoint.dir`` and read them back.

    Unlike a checkpoint, the table is columnar and tells Spark its true size, which keeps the
    plans of loops small. The shuffle files that led to it are dropped at once, and the folder
    when the application ends. ``measures`` are aggregates to compute during the write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.observe(
            observation, F.count("*").alias("_rows"), *metric_cols
        ).write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    metric_values = observation.get
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        metric_values["_rows"],
        metric_values,
        path,
    )


def salt(df: DataFrame, *spread_by: str) -> Column:
    """Return a salt in ``[0, shuffle partitions)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), get_shuffle_partitions(df.sparkSession)).cast(
        "int"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting every join key of ``skewed_df`` across all partitions.

    Lookup rows are replicated only for the salts that occur with each key, so no upfront count,
    ranking or broadcast is needed. ``skewed_df`` is read twice; materialize it if it is expensive
    to compute.
    """
    salted_df = skewed_df.withColumn("_salt", salt(skewed_df, *spread_by))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
