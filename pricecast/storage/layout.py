"""Table partitioning by time period and by hash bucket of the series key."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from pricecast.storage import files
from pricecast.storage.specs import BUCKET_COLUMN, TableSpec

_METADATA_FILE = "_table.json"
_VISIBLE_FILE_GLOB = "[^._]*"


class Partition(NamedTuple):
    """A table partition, the smallest unit of rewrite. Only date partitions have a ``period``."""

    bucket: int
    period: date | None = None


def read_table_spec(spark: SparkSession, location: str) -> TableSpec:
    """Read the spec that the table at ``location`` was created with."""
    return TableSpec(
        **json.loads(files.read_text(spark, f"{location}/{_METADATA_FILE}"))["spec"]
    )


class PartitionLayout:
    """Maps a table's partitions to SQL expressions and directories.

    ``cell_columns`` lists the partition columns in :class:`Partition` field order.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, location: str, buckets: int
    ) -> None:
        """Load an existing table's bucket count, or write the count and spec for a new table."""
        self._spark = spark
        self._spec = spec
        self._location = location
        self.cell_columns = spec.partitioned_by[::-1]
        if existing_metadata := files.read_text(spark, f"{location}/{_METADATA_FILE}"):
            self.buckets = json.loads(existing_metadata)["buckets"]
            return
        if files.glob_paths(spark, location, _VISIBLE_FILE_GLOB):
            raise ValueError(
                f"{location} has files but no {_METADATA_FILE}; append them to a new table"
            )
        self.buckets = buckets if spec.bucketed_by else 1
        metadata = json.dumps({"buckets": self.buckets, "spec": asdict(spec)})
        files.write_text(spark, f"{location}/{_METADATA_FILE}", metadata)

    def period_of(self, time_expr: str) -> str:
        """Return SQL that truncates a date or timestamp expression to the partition period."""
        date_expr = f"CAST({time_expr} AS date)"
        return (
            f"trunc({date_expr}, 'month')"
            if self._spec.period == "month"
            else date_expr
        )

    def derived(self, columns: Collection[str]) -> dict[str, str]:
        """Return a SQL expression for each partition column derivable from ``columns``."""
        spec, exprs = self._spec, {}
        if spec.bucketed_by is None:
            exprs[BUCKET_COLUMN] = "0"
        elif spec.bucketed_by in columns:
            bucket_key = (
                f"CAST(`{spec.bucketed_by}` AS {spec.columns[spec.bucketed_by]})"
            )
            exprs[BUCKET_COLUMN] = f"pmod(xxhash64({bucket_key}), {self.buckets})"
        if spec.dated_by in columns:
            exprs[spec.period] = self.period_of(f"`{spec.dated_by}`")
        return exprs

    def condition(self, partitions: Collection[Partition]) -> str:
        """Return a SQL predicate that matches exactly the given partitions."""
        buckets_by_period = defaultdict(list)
        for partition in sorted(partitions):
            buckets_by_period[partition.period].append(str(partition.bucket))
        predicates = (
            f"{BUCKET_COLUMN} IN ({', '.join(buckets)})"
            + (f" AND `{self._spec.period}` = DATE '{period}'" if period else "")
            for period, buckets in buckets_by_period.items()
        )
        return " OR ".join(predicates) or "false"

    def clause(self, partition: Partition) -> str:
        """Return the SQL ``PARTITION`` clause for a partition."""
        period_sql = (
            f"`{self._spec.period}` = '{partition.period}', "
            if partition.period
            else ""
        )
        return f"PARTITION ({period_sql}{BUCKET_COLUMN} = {partition.bucket})"

    def parse(self, partition_path: str) -> Partition:
        """Parse a table-relative directory path or partition name into a :class:`Partition`."""
        *period, bucket = re.findall(r"=([^/]+)", partition_path)
        return Partition(int(bucket), *map(date.fromisoformat, period))

    def cells_on_disk(self) -> set[Partition]:
        """Return the partitions that have a directory on disk."""
        pattern = "/".join(f"{name}=*" for name in self._spec.partitioned_by)
        return set(
            map(self.parse, files.glob_paths(self._spark, self._location, pattern))
        )

    def files_of(self, partitions: Collection[Partition]) -> str:
        """Return a glob for the data files in the buckets and periods of the given partitions."""
        column_values = [
            ",".join({str(partition[i]) for partition in partitions}) or "none"
            for i in (0, 1)
        ]
        dir_globs = [
            f"{name}={{{values}}}"
            for name, values in zip(self.cell_columns, column_values)
        ]
        return "/".join([*reversed(dir_globs), _VISIBLE_FILE_GLOB])

    def fingerprint(self, pattern: str) -> str:
        """Hash the matching file paths to detect changes, as every write creates new file names."""
        paths = sorted(files.glob_paths(self._spark, self._location, pattern))
        return hashlib.sha256("\n".join(paths).encode()).hexdigest()
