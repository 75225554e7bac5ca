"""Normalization, validation and merge analysis for an external forecasting service's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numeric import is_finite
from pricecast.operators.merging import keep_latest
from pricecast.operators.skew import lookup_join, scan_blocks, split_into_blocks
from pricecast.schemas import FORECAST_KEY, RUN_ERROR_COLUMNS
from pricecast.session import materialize
from pricecast.settings import MAX_HORIZON


def normalize_model_output(output: DataFrame) -> DataFrame:
    """Map raw model output to the forecast table schema, keeping its ``run_id``.

    The service returns the series as a JSON string, quotes included, and uses timestamps where the
    table stores dates. ``horizon_d`` is the horizon of the run, not the step of the row.
    """
    return output.select(
        "run_id",
        F.replace("series", F.lit('"')).alias("symbol"),
        F.col("ts").cast("date"),
        "model_name",
        F.col("forecast").alias("predicted_close"),
        F.col("run_ts").alias("trained_at"),
        F.col("horizon").alias("horizon_d"),
        F.col("run_ts").alias("load_ts"),
    )


def validate_runs(output: DataFrame) -> DataFrame:
    """Return row, series and error counts per run; a run with no errors is ``accepted``.

    Exact duplicates count once. They are dropped before normalization, because rows that become
    identical only afterwards must be reported as duplicate keys.
    """
    error_conditions = {
        "missing_keys": F.isnull("symbol") | F.isnull("ts"),
        "bad_forecasts": F.isnull("predicted_close") | ~is_finite("predicted_close"),
        "bad_horizons": ~F.col("horizon_d").between(1, MAX_HORIZON),
    }
    is_duplicate_key = (F.col("row_count") > 1) & (F.col("missing_keys") == 0)
    return (
        normalize_model_output(output.distinct())
        .groupBy("run_id", *FORECAST_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
        .groupBy("run_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("symbol").alias("series_count"),
            *(F.sum(name).alias(name) for name in error_conditions),
            F.count_if(is_duplicate_key).alias("repeated_keys"),
        )
        .withColumn("accepted", F.greatest(*RUN_ERROR_COLUMNS) == 0)
    )


def rejected_runs(output: DataFrame) -> DataFrame:
    """Return the rows of :func:`validate_runs` for runs that failed validation."""
    return validate_runs(output).filter(~F.col("accepted")).drop("accepted")


def get_accepted_forecasts(output: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the latest run's row for each forecast key, excluding runs in ``rejected``."""
    accepted = lookup_join(
        normalize_model_output(output),
        rejected.select("run_id"),
        keys=["run_id"],
        spread_by=FORECAST_KEY,
        how="left_anti",
    )
    return keep_latest(accepted, FORECAST_KEY, "run_id")


def classify_merge_actions(stored: DataFrame, output: DataFrame) -> DataFrame:
    """Label each key with the action a merge would take: ``insert``, ``update`` or ``untouched``."""
    old = stored.select(*FORECAST_KEY, F.col("predicted_close").alias("old_close"))
    new = get_accepted_forecasts(output, materialize(rejected_runs(output))).select(
        *FORECAST_KEY, F.col("predicted_close").alias("new_close"), "run_id"
    )
    action = (
        F.when(F.isnull("old_close"), "insert")
        .when(F.isnull("run_id"), "untouched")
        .otherwise("update")
    )
    return old.join(new, list(FORECAST_KEY), "full").select(
        *FORECAST_KEY, action.alias("merge_action"), "old_close", "new_close", "run_id"
    )


def forecast_revisions(output: DataFrame) -> DataFrame:
    """Summarize run-to-run forecast changes for each key predicted by more than one run.

    Invalid rows are dropped individually, and duplicate keys within a run use the largest value.
    A hot key may appear in a large share of all runs, in which case it is scanned in blocks.
    """
    valid = (
        normalize_model_output(output)
        .dropna(subset=["symbol", "ts"])
        .filter(is_finite("predicted_close"))
    )
    per_run = valid.groupBy(*FORECAST_KEY, "run_id").agg(
        F.max("predicted_close").alias("forecast")
    )
    blocks = split_into_blocks(per_run, FORECAST_KEY, "run_id", sized_by=valid)
    return (
        scan_blocks(blocks, FORECAST_KEY, "run_id", carry=["forecast"])
        .groupBy(*FORECAST_KEY)
        .agg(
            F.count("*").alias("run_count"),
            F.min_by("forecast", "run_id").alias("first_forecast"),
            F.max_by("forecast", "run_id").alias("last_forecast"),
            F.max(F.abs(F.col("forecast") - F.col("previous.forecast"))).alias(
                "largest_step"
            ),
        )
        .filter(F.col("run_count") > 1)
    )
