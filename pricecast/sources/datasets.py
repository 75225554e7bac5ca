"""Readers for datasets: directories that store each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pricecast import schemas

_TABLE_SCHEMAS = {
    "fetch_runs": schemas.FETCH_RUNS,
    "forecast_settings": schemas.FORECAST_SETTINGS,
    "forecasts": schemas.FORECASTS,
    "landed_lines": schemas.LANDED_LINES,
    "model_output": schemas.MODEL_OUTPUT,
    "quote_frames": schemas.QUOTE_FRAMES,
    "quote_rows": schemas.QUOTE_ROWS,
    "staged_bars": schemas.STAGED_BARS,
    "stock_prices": schemas.STOCK_PRICES,
    "watchlist": schemas.WATCHLIST,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> DataFrame:
    """Read Parquet with an explicit schema, which also works for an empty directory."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = table_path(data_dir, name)
    if name in _TABLE_SCHEMAS:
        return read_with_schema(spark, path, _TABLE_SCHEMAS[name])
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
