"""Staging area for data waiting to be committed to a table."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pricecast.schemas import Columns, to_ddl
from pricecast.storage import files
from pricecast.storage.layout import Partition


class PendingCommit(NamedTuple):
    """An in-progress commit: partitions to drop, affected files and their prior fingerprint."""

    emptied: list[Partition]
    files: str
    fingerprint: str


class StagingArea:
    """Staged rows for a table, plus a marker file recording whether their commit is pending.

    The marker is written once the rows pass validation and cleared once the commit completes or
    is aborted. A run interrupted in between leaves both behind for the next run to recover.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns) -> None:
        self._spark = spark
        self._folder = path
        self._note = f"{path}/_pending.json"
        self._columns = columns

    @contextmanager
    def holding(self, df: DataFrame) -> Iterator[DataFrame]:
        """Overwrite the directory with ``df``; delete it on exit unless a commit is pending."""
        try:
            df.write.mode("overwrite").parquet(self._folder)
            yield self.rows()
        finally:
            if self.pending() is None:
                fs, path = files.resolve_hadoop_path(self._spark, self._folder)
                fs.delete(path, True)

    def is_in_use(self) -> bool:
        """Return whether a writer is active or was interrupted before cleaning up."""
        return files.exists(self._spark, self._folder)

    def rows(self) -> DataFrame:
        """Read the staged rows."""
        return self._spark.read.schema(to_ddl(self._columns)).parquet(self._folder)

    def mark_pending(self, commit: PendingCommit) -> None:
        """Write the marker to record that the staged rows are about to be committed."""
        files.write_text(
            self._spark, self._note, json.dumps(commit._asdict(), default=str)
        )

    def mark_settled(self) -> None:
        """Clear the pending commit marker."""
        files.write_text(self._spark, self._note, "")

    def pending(self) -> PendingCommit | None:
        """Return the pending commit, if any.

        A partially written marker is ignored, since the table is only modified once it is complete.
        """
        try:
            marker = json.loads(files.read_text(self._spark, self._note))
        except json.JSONDecodeError:
            return None
        emptied = [
            Partition(bucket, day and date.fromisoformat(day))
            for bucket, day in marker["emptied"]
        ]
        return PendingCommit(emptied, marker["files"], marker["fingerprint"])
