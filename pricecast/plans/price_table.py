"""Plans for initializing, maintaining, validating and exporting the price table."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.jobs import ingest, maintenance
from pricecast.operators import bar_loads, constraints
from pricecast.plans.common import (
    CATCH_UP_RUN_TS,
    SNAPSHOT_RUN_TS,
    window_start,
    create_scratch_warehouse,
)
from pricecast.schemas import BAR_KEY
from pricecast.session import new_scratch_path
from pricecast.sources.datasets import read_table, read_tables
from pricecast.sources.exports import export_bars, read_export
from pricecast.storage import Warehouse
from pricecast.storage.specs import FORECASTS, PRICES

# Columns that must be populated for the jobs to use a row.
NEEDED_COLUMNS = {
    "quote_rows": ("symbol", "quote_date", "close"),
    "model_output": ("series", "ts", "forecast"),
    "stock_prices": (*PRICES.required, "close"),
    "forecasts": FORECASTS.required,
}


def bootstrap_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load the warehouse, rerun setup, then return its schemas and row counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.set_up()
    warehouse.prices.append(read_table(spark, data_dir, "stock_prices"))
    warehouse.forecasts.append(read_table(spark, data_dir, "forecasts"))
    warehouse.set_up()
    return warehouse.describe()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged bars, replacing old bars with corrections, and return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    ingest.upsert_staged(warehouse, read_table(spark, data_dir, "staged_bars"))
    return warehouse.prices.read()


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-symbol changes that upserting the staged bars would make."""
    return bar_loads.build_change_report(
        *read_tables(spark, data_dir, "stock_prices", "staged_bars")
    )


def delete_bars_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the bars that match a staged key, then return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    maintenance.withdraw_bars(warehouse, read_table(spark, data_dir, "staged_bars"))
    return warehouse.prices.read()


def backfill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged bars that are missing from the price table, then return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    maintenance.backfill_bars(warehouse, read_table(spark, data_dir, "staged_bars"))
    return warehouse.prices.read()


def restate_adjusted_closes(
    spark: SparkSession, data_dir: str, run_ts: datetime = CATCH_UP_RUN_TS
) -> DataFrame:
    """Restate adjusted closes using the staged adjustment factors, then return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    maintenance.restate_adjusted(
        warehouse, read_table(spark, data_dir, "staged_bars"), run_ts
    )
    return warehouse.prices.read()


def compact_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars and compact small files, then return the price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PRICES)
    maintenance.backfill_bars(warehouse, read_table(spark, data_dir, "staged_bars"))
    maintenance.compact_prices(warehouse)
    return warehouse.prices.read()


def expire_old_bars(
    spark: SparkSession, data_dir: str, run_ts: datetime = SNAPSHOT_RUN_TS
) -> DataFrame:
    """Expire bars older than the lookback window and report rows removed and kept per symbol."""
    return maintenance.expire_bars(
        create_scratch_warehouse(spark, data_dir, PRICES), window_start(run_ts)
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each staged bar's close, for point-in-time queries."""
    return bar_loads.build_revision_history(
        *read_tables(spark, data_dir, "stock_prices", "staged_bars")
    )


def export_sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars sorted by symbol and date, then read them back with their row numbers."""
    export_dir = new_scratch_path(spark, "export")
    export_bars(read_table(spark, data_dir, "stock_prices"), export_dir)
    return read_export(spark, export_dir)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column of the incoming and stored tables."""
    checks = (
        constraints.count_missing_values(
            read_table(spark, data_dir, table_name), columns
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, columns in NEEDED_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, checks)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated by appending the staged bars or publishing all models."""
    prices, staged, forecasts = read_tables(
        spark, data_dir, "stock_prices", "staged_bars", "forecasts"
    )
    price_duplicates = constraints.repeated_keys(
        prices.unionByName(staged.drop("load_id")), BAR_KEY, "close"
    )
    forecast_duplicates = constraints.repeated_keys(
        forecasts, ["symbol", "ts"], "predicted_close"
    )

    def add_label(check_name: str, duplicates: DataFrame) -> DataFrame:
        return duplicates.select(F.lit(check_name), "*").toDF(
            "check_name", "symbol", "key_date", "copies", "distinct_values"
        )

    return add_label("price_append", price_duplicates).unionByName(
        add_label("final_forecasts", forecast_duplicates)
    )
