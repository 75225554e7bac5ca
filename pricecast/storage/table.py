"""Key-based inserts, upserts and deletes on a Parquet table.

Plain Parquet tables have no ``MERGE``, ``DELETE``, constraints or transactions. Incoming rows are
therefore validated and compared with the existing rows. The partitions that actually change are
written to a staging directory and then copied over the old ones with ``INSERT OVERWRITE``. A write
that fails before Spark commits that copy is discarded; one interrupted during the commit is
completed by the next write. A table supports only one writer at a time.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.dates import date_literal
from pricecast.operators import merging
from pricecast.operators.constraints import (
    Audit,
    ConstraintError,
    audit_rows,
    audit_series,
)
from pricecast.schemas import to_ddl
from pricecast.session import cached
from pricecast.storage import files
from pricecast.storage.layout import Partition, PartitionLayout
from pricecast.storage.specs import TableSpec
from pricecast.storage.staging import PendingCommit, StagingArea

SMALL_FILE_BYTES = 4 * 1024 * 1024


class UnfinishedWriteError(RuntimeError):
    """Raised when a table is read while a write is only partially committed."""


class Table:
    """A table in a :class:`~pricecast.storage.Warehouse`, created with its layer if missing.

    Input columns are matched to the table schema by name. Missing columns are filled with nulls,
    and extra columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        schema: str,
        schema_path: str,
        buckets: int,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{schema}.{spec.name}"
        self.location = f"{schema_path}/{spec.name}"
        self._staging = StagingArea(
            spark, f"{self.location}.staging", spec.stored_columns
        )
        self._register(schema, schema_path)
        self.layout = PartitionLayout(spark, spec, self.location, buckets)
        self.refresh()

    def refresh(self) -> None:
        """Refresh table metadata to pick up files and partitions written by other sessions."""
        if self.layout.cells_on_disk() != self.cells():
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def stored(self, cells: Collection[Partition] | None = None) -> DataFrame:
        """Read all stored columns from the partitions in ``cells``, or from the whole table."""
        if self._is_half_published():
            raise UnfinishedWriteError(
                f"{self.name} is being written, or its writer stopped and must be run again"
            )
        df = self.spark.table(self.name)
        return df if cells is None else df.filter(self.layout.condition(cells))

    def read(
        self, since: date | None = None, groups: DataFrame | None = None
    ) -> DataFrame:
        """Read the declared columns of rows dated on or after ``since`` that match ``groups``.

        ``groups`` holds values for a subset of the key columns. Non-matching partitions are pruned.
        """
        df = self.stored() if groups is None else self._stored_of(groups)
        if since is not None:
            start_date = f"DATE '{since.isoformat()}'"
            df = df.filter(
                f"`{self.spec.period}` >= {self.layout.period_of(start_date)} "
                f"AND `{self.spec.dated_by}` >= {start_date}"
            )
        return df.select(*self.spec.columns)

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the declared columns of rows dated on any of ``days``, which must not be empty."""
        date_literals = [f"DATE '{day.isoformat()}'" for day in days]
        df = self.stored().filter(
            f"`{self.spec.period}` IN ({', '.join(map(self.layout.period_of, date_literals))}) "
            f"AND CAST(`{self.spec.dated_by}` AS date) IN ({', '.join(date_literals)})"
        )
        return df.select(*self.spec.columns)

    def count(self) -> int:
        """Return the number of rows."""
        return self.stored().count()

    def cells(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {self.layout.parse(row.partition) for row in partitions}

    def append(self, rows: DataFrame) -> None:
        """Bulk-load rows known to be complete, distinct and new, skipping constraint checks."""
        self.recover()
        self._add(self._conform(rows))

    def insert_missing(self, rows: DataFrame) -> Audit:
        """Append rows whose key is not yet in the table, without rewriting existing files."""
        self.recover()
        with cached(self._conform(rows)) as batch_df:
            audit, partitions = self._check(batch_df)
            if partitions:
                self._add(
                    merging.anti_join_history(
                        batch_df, self.stored(partitions), self.spec.key
                    )
                )
        return audit

    def upsert(self, rows: DataFrame, newer_by: str | None = None) -> Audit:
        """Update rows whose key already exists and insert the rest.

        With ``newer_by``, an existing row is only replaced by one with a higher value in that
        column, so batches are idempotent and can be applied in any order. Only partitions with
        changed rows are rewritten, and none if the batch only inserts rows.
        """
        self.recover()
        with cached(self._conform(rows)) as batch_df:
            audit, partitions = self._check(batch_df)
            if not partitions.isdisjoint(self.cells()):
                self._apply(
                    merging.get_upsert_changes(
                        self.stored(partitions), batch_df, self.spec.key, newer_by
                    )
                )
            elif partitions:
                self._add(batch_df)
        return audit

    def replace(
        self, rows: DataFrame, cells: Collection[Partition] | None = None
    ) -> Audit:
        """Overwrite the partitions in ``cells``, or the whole table, with ``rows``."""
        self.recover()
        with self._staging.holding(self._balanced(self._conform(rows))) as staged_df:
            audit, staged_partitions = self._check(staged_df, in_series=True)
            if cells is not None and not staged_partitions <= set(cells):
                raise ValueError(
                    f"rows for {self.name} lie outside the partitions to replace"
                )
            target_partitions = (
                self.cells() if cells is None else self.cells() & set(cells)
            )
            self._publish(
                staged_partitions, emptied=target_partitions - staged_partitions
            )
        return audit

    def replace_groups(self, groups: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching ``groups`` with ``rows``, rewriting only changed partitions.

        See :meth:`read` for ``groups``. Every input row must belong to one of the groups.
        """
        self.recover()
        with cached(self._conform(rows)) as new_df:
            diff_df = merging.symmetric_difference(self._stored_of(groups), new_df)
            partition_rows = (
                diff_df.select(*self.layout.cell_columns).distinct().collect()
            )
            if partitions := {Partition(*row) for row in partition_rows}:
                retained_df = merging.anti_join(
                    self.stored(partitions), groups, groups.columns
                )
                self.replace(
                    retained_df.unionByName(
                        new_df.filter(self.layout.condition(partitions))
                    ),
                    partitions,
                )

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete rows whose key appears in ``keys``."""
        with cached(
            self._conform(keys.select(*self.spec.key).distinct(), self.spec.key)
        ) as batch_df:
            self.replace_groups(batch_df.select(*self.spec.key), self._no_rows())

    def delete_before(self, cutoff: date) -> None:
        """Delete rows dated before ``cutoff``, reading only the boundary period's partitions."""
        self.recover()
        if expiring := {
            partition for partition in self.cells() if partition.period < cutoff
        }:
            last_period = max(partition.period for partition in expiring)
            boundary_df = self.stored(
                [partition for partition in expiring if partition.period == last_period]
            )
            self.replace(
                boundary_df.filter(F.col(self.spec.dated_by) >= date_literal(cutoff)),
                expiring,
            )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> int:
        """Compact partitions with multiple small files and return the number of rows rewritten."""
        self.recover()
        fragmented_df = (
            self.stored()
            .filter(F.col("_metadata.file_size") < small_file_bytes)
            .groupBy(*self.layout.cell_columns)
            .agg(F.count_distinct("_metadata.file_name").alias("files"))
            .filter(F.col("files") > 1)
        )
        partitions = {Partition(*row[:-1]) for row in fragmented_df.collect()}
        return (
            self.replace(self.stored(partitions), partitions).rows if partitions else 0
        )

    def recover(self) -> None:
        """Recover an interrupted write: complete it if partially committed, else discard it."""
        self.refresh()
        if self._staging.is_in_use():
            if self._is_half_published():
                self._copy_staged(self._staging.pending().emptied)
            self._staging.mark_settled()
            with self._staging.holding(self._no_rows()):
                pass

    def _register(self, schema: str, schema_path: str) -> None:
        sql = self.spark.sql
        files.make_dirs(self.spark, self.location)
        sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_to_sql_literal(schema_path)}"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.stored_columns)}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(self.spec.partitioned_by)}) "
            f"LOCATION {_to_sql_literal(self.location)} "
            f"TBLPROPERTIES ('pricecast.location' = {_to_sql_literal(self.location)})"
        )
        properties = dict(sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get("pricecast.location") != self.location:
            raise ValueError(f"the catalog has another table named {self.name}")
        # Inserts only pick up write options that are set on the table.
        option, attempt = files.new_attempt_option()
        sql(f"ALTER TABLE {self.name} SET SERDEPROPERTIES ('{option}' = '{attempt}')")

    def _stored_of(self, groups: DataFrame) -> DataFrame:
        df = self.stored()
        if partition_exprs := self.layout.derived(groups.columns):
            (partition_values,) = groups.selectExpr(
                *map("collect_set({})".format, partition_exprs.values())
            ).collect()
            for name, values in zip(partition_exprs, partition_values, strict=True):
                df = df.filter(F.col(name).cast("string").isin(*map(str, values)))
        return df.join(groups, groups.columns, "left_semi").select(
            *self.spec.stored_columns
        )

    def _apply(self, changes_df: DataFrame) -> None:
        with cached(changes_df):
            partition_rows = (
                changes_df.select("replaces", *self.layout.cell_columns)
                .distinct()
                .collect()
            )
            df = changes_df.drop("replaces")
            partitions = {Partition(*row[1:]) for row in partition_rows}
            if any(row.replaces for row in partition_rows):
                # The key determines the partition. Partition columns go first to keep its rows together.
                merge_key = (*self.spec.partitioned_by, *self.spec.key)
                with self._staging.holding(
                    merging.upsert(self.stored(partitions), df, merge_key)
                ):
                    self._publish(partitions, emptied=set())
            elif partitions:
                self._add(df)

    def _publish(
        self, staged_partitions: set[Partition], emptied: set[Partition]
    ) -> None:
        affected_files = self.layout.files_of(staged_partitions | emptied)
        prior_fingerprint = self.layout.fingerprint(affected_files)
        self._staging.mark_pending(
            PendingCommit(sorted(emptied), affected_files, prior_fingerprint)
        )
        try:
            self._copy_staged(emptied)
        except Exception:
            if not self._is_half_published():
                self._staging.mark_settled()
            raise
        self._staging.mark_settled()

    def _is_half_published(self) -> bool:
        commit = self._staging.pending()
        return commit is not None and commit.fingerprint != self.layout.fingerprint(
            commit.files
        )

    def _copy_staged(self, emptied: Collection[Partition]) -> None:
        self._insert(self._staging.rows(), overwrite=True)
        if emptied:
            self._drop(emptied)

    def _add(self, rows: DataFrame) -> None:
        self._insert(self._balanced(rows), overwrite=False)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by table partition, unless there is only one; Spark splits large partitions."""
        if self.layout.buckets == 1 and not self.spec.dated_by:
            return rows
        return rows.hint("rebalance", *self.spec.partitioned_by)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        """Write files sorted by key so their statistics allow data skipping; does not shuffle."""
        sorted_df = rows.sortWithinPartitions(*self.spec.partitioned_by, *self.spec.key)
        sorted_df.write.insertInto(self.name, overwrite)
        # Streaming micro-batches belong to a cloned session with its own cached file listing.
        self.spark.catalog.refreshTable(self.name)

    def _drop(self, cells: Collection[Partition]) -> None:
        """Truncate partitions, then drop them; dropping alone keeps an external table's data."""
        columns = self._no_rows().drop(*self.spec.partitioned_by).columns
        empty_query = (
            f"SELECT {', '.join(f'NULL AS `{name}`' for name in columns)} WHERE false"
        )
        for partition in cells:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {self.layout.clause(partition)} {empty_query}"
            )
        clauses = ", ".join(map(self.layout.clause, cells))
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _no_rows(self) -> DataFrame:
        return self._conform(self.spark.range(0), required=())

    def _conform(
        self, rows: DataFrame, required: Collection[str] | None = None
    ) -> DataFrame:
        column_exprs = {name.lower(): f"`{name}`" for name in rows.columns}
        required_columns = self.spec.required if required is None else required
        if missing_columns := [
            name for name in required_columns if name not in column_exprs
        ]:
            raise ValueError(
                f"rows for {self.name} lack the required columns {missing_columns}"
            )
        column_exprs |= self.layout.derived(column_exprs)
        return rows.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.spec.stored_columns.items()
            )
        )

    def _check(
        self, rows: DataFrame, in_series: bool = False
    ) -> tuple[Audit, set[Partition]]:
        audit_fn = audit_series if in_series else audit_rows
        audit = audit_fn(
            rows, self.spec.key, self.spec.required, self.layout.cell_columns
        )
        if not audit.passed:
            raise ConstraintError(self.name, audit)
        return audit, {Partition(*partition) for partition in audit.partitions}


def _to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
