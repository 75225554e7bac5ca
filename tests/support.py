"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecast import Layers, Warehouse
from pricecast.schemas import Columns, to_ddl

START_DATE = date(2024, 3, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START_DATE``, which is a Friday."""
    return START_DATE + timedelta(days=offset)


def make_df(
    spark: SparkSession, columns: Columns | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else to_ddl(columns)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def open_warehouse(
    spark: SparkSession, location: str, layers: Layers | None = None
) -> Warehouse:
    """Open the warehouse at ``location`` with a unique catalog prefix to simulate a new session."""
    return Warehouse(spark, location, layers, prefix=f"test_{uuid.uuid4().hex[:8]}_")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(data_dir: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles within a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: Path, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Order by exact values first, so floating-point error cannot reorder distinct keys."""
    exact = [
        (1, value) if isinstance(value, int | str | date) else (0, 0) for value in row
    ]
    doubles = [
        (1, f"{value:.6e}") if isinstance(value, float) else (0, "") for value in row
    ]
    return exact, doubles
