"""A warehouse with three layers of tables under one root location."""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.session import new_scratch_path
from pricecast.storage import files
from pricecast.storage.layout import read_table_spec
from pricecast.storage.specs import (
    CORE_TABLES,
    FINAL,
    FORECASTS,
    PRICES,
    TableSpec,
    validate_identifier,
)
from pricecast.storage.table import Table

DEFAULT_BUCKETS = 4


@dataclass(frozen=True)
class Layers:
    """Layer names for ingested data, models and published results."""

    raw: str = "raw"
    model: str = "model"
    analytics: str = "analytics"


class Warehouse:
    """Tables stored at ``<location>/<layer>/<table>`` and registered as ``<layer>.<table>``.

    Layers and tables are created on first use. ``prefix`` is prepended to the layer names in the
    catalog, so that several warehouses can share one catalog.

    A new table splits its symbols into ``buckets`` buckets, a count that cannot change later.
    Writes rewrite one bucket of one month at a time, so target a few hundred megabytes for each.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layers: Layers | None = None,
        prefix: str = "",
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        if buckets < 1:
            raise ValueError(f"a table needs at least one bucket, not {buckets}")
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.layers = layers or Layers()
        self.prefix = prefix
        self.buckets = buckets
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the shared scratch directory."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix=prefix)

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table defined by ``spec``."""
        if (spec.layer, spec.name) not in self._tables:
            layer = self._layer_name(spec)
            schema = validate_identifier(self.prefix + layer)
            table = Table(
                self.spark, spec, schema, f"{self.location}/{layer}", self.buckets
            )
            self._tables[spec.layer, spec.name] = table
        return self._tables[spec.layer, spec.name]

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table defined by ``spec`` exists."""
        return files.exists(
            self.spark, f"{self.location}/{self._layer_name(spec)}/{spec.name}"
        )

    @property
    def prices(self) -> Table:
        """Daily price bars."""
        return self.table(PRICES)

    @property
    def forecasts(self) -> Table:
        """The latest prediction per model, symbol and date."""
        return self.table(FORECASTS)

    @property
    def final(self) -> Table:
        """Actual and predicted closes combined into one time series."""
        return self.table(FINAL)

    def set_up(self) -> None:
        """Create the three layers and their core tables if missing, preserving existing data."""
        self._tables.clear()
        for spec in CORE_TABLES:
            self.table(spec)

    def recover(self) -> None:
        """Recover interrupted writes in all tables. Call only when no job is running."""
        for staging_dir in files.glob_paths(self.spark, self.location, "*/*.staging"):
            location = f"{self.location}/{staging_dir.removesuffix('.staging')}"
            self.table(read_table_spec(self.spark, location)).recover()

    def describe(self) -> DataFrame:
        """Return one row per declared core table column, with its stored type and row count."""
        return reduce(DataFrame.unionByName, map(self._describe, CORE_TABLES))

    def _describe(self, spec: TableSpec) -> DataFrame:
        df = self.table(spec).read()
        column_structs = [
            F.struct(
                F.lit(self._layer_name(spec)).alias("layer"),
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(name in spec.key).alias("in_key"),
                F.lit(name in spec.required).alias("is_required"),
            )
            for name, data_type in df.dtypes
        ]
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.select(F.inline(F.array(*column_structs)), "row_count")

    def _layer_name(self, spec: TableSpec) -> str:
        return validate_identifier(getattr(self.layers, spec.layer))
