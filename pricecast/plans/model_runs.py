"""Plans for validating and merging the output of an external forecasting service."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs.forecast import merge_model_runs
from pricecast.operators import model_runs
from pricecast.plans.common import create_scratch_warehouse
from pricecast.sources.datasets import read_table, read_tables
from pricecast.storage.specs import FORECASTS


def merge_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every valid model run into the forecast table and return the table."""
    warehouse = create_scratch_warehouse(spark, data_dir, FORECASTS)
    merge_model_runs(warehouse, read_table(spark, data_dir, "model_output"))
    return warehouse.forecasts.read()


def validate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's forecast table constraint violations and whether it can be merged."""
    return model_runs.validate_runs(read_table(spark, data_dir, "model_output"))


def forecast_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each key, along with its old and new predictions."""
    return model_runs.classify_merge_actions(
        *read_tables(spark, data_dir, "forecasts", "model_output")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each date's forecast revisions across runs, which the merge does not retain."""
    return model_runs.forecast_revisions(read_table(spark, data_dir, "model_output"))
