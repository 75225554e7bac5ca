"""Unique key and not-null constraint checks, which Parquet tables do not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.bitmaps import bitmap_count_distinct, bitmap_bucket
from pricecast.functions.numeric import nan_to_null
from pricecast.operators.merging import split_series_key


@dataclass(frozen=True)
class Audit:
    """Constraint check results from a single pass over a batch.

    Attributes:
        rows: the number of rows.
        repeated_keys: the number of keys that occur in more than one row.
        missing: the null count for each required column that contains nulls.
        partitions: the distinct values of the partition columns.
    """

    rows: int
    repeated_keys: int
    missing: dict[str, int]
    partitions: frozenset[tuple]

    @property
    def passed(self) -> bool:
        """Whether all constraints are satisfied."""
        return not (self.repeated_keys or self.missing)


class ConstraintError(ValueError):
    """Raised when rows have duplicate keys or nulls in a required column."""

    def __init__(self, label: str, audit: Audit) -> None:
        violations = [
            f"{count} nulls in {column}" for column, count in audit.missing.items()
        ]
        if audit.repeated_keys:
            violations.append(f"{audit.repeated_keys} colliding keys")
        super().__init__(f"rows for {label} were rejected: {', '.join(violations)}")
        self.audit = audit


def audit_rows(
    rows: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    partitioned_by: Sequence[str] = (),
) -> Audit:
    """Validate ``rows`` in one pass, with no shuffle if they are already partitioned by ``key``.

    ``partitioned_by`` lists columns derived from the key; their distinct values are reported.
    """
    return _audit_groups(rows, key, F.lit(1), required, partitioned_by)


def audit_series(
    rows: DataFrame,
    key: Sequence[str],
    required: Sequence[str],
    partitioned_by: Sequence[str] = (),
) -> Audit:
    """Run the same checks as :func:`audit_rows`, optimized for rows ordered by time series.

    The date in the key is packed into bitmaps, so about one row per series and month is shuffled.
    Falls back to per-key counts only if duplicates are detected.
    """
    series_cols, date_col = split_series_key(rows, key)
    if date_col is not None:
        epoch_day = F.unix_date(date_col)
        group_cols = [*series_cols, bitmap_bucket(epoch_day)]
        audit = _audit_groups(
            rows, group_cols, bitmap_count_distinct(epoch_day), required, partitioned_by
        )
        if not audit.repeated_keys:
            return audit
    return audit_rows(rows, key, required, partitioned_by)


def _audit_groups(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    distinct_key_count: Column,
    required: Sequence[str],
    partitioned_by: Sequence[str],
) -> Audit:
    count_aliases = {f"filled_{column}": column for column in required}
    group_counts = rows.groupBy(*group_cols, *partitioned_by).agg(
        F.expr("count(*) AS members"),
        distinct_key_count.alias("keys"),
        *(
            F.expr(f"count(`{column}`) AS `{name}`")
            for name, column in count_aliases.items()
        ),
    )
    (totals,) = group_counts.selectExpr(
        "coalesce(sum(members), 0) AS members",
        "count_if(members > keys) AS repeated_keys",
        f"collect_set(struct({', '.join(partitioned_by)})) AS partitions",
        *(
            f"sum(members - `{name}`) AS `nulls_{column}`"
            for name, column in count_aliases.items()
        ),
    ).collect()
    return Audit(
        rows=totals.members,
        repeated_keys=totals.repeated_keys,
        missing={
            column: nulls for column in required if (nulls := totals[f"nulls_{column}"])
        },
        partitions=frozenset(map(tuple, totals.partitions)),
    )


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null or NaN values, returning one row per column even for empty input."""
    dtypes = dict(rows.dtypes)

    def count_nulls(name: str) -> Column:
        value = (
            nan_to_null(name) if dtypes[name] in ("double", "float") else F.col(name)
        )
        null_count = F.count_if(value.isNull())
        return F.struct(
            F.lit(name).alias("column_name"), null_count.alias("missing_rows")
        )

    return (
        rows.agg(
            F.count("*").alias("total_rows"),
            F.array(*map(count_nulls, columns)).alias("tallies"),
        )
        .select(F.inline("tallies"), "total_rows")
        .select("column_name", "total_rows", "missing_rows")
        .withColumn("passed", F.col("missing_rows") == 0)
    )


def repeated_keys(rows: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and ``distinct_values`` count.

    ``value_col`` is the double column whose distinct values are counted. One distinct value means
    the duplicates are harmless; more than one means they conflict.
    """
    return (
        rows.groupBy(*key)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(nan_to_null(value_col)).alias("distinct_values"),
        )
        .filter(F.col("copies") > 1)
    )
