"""Replay daily drift forecasts over a range of run dates in a single query plan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting.lines import drift_slope_from_summary
from pricecast.forecasting.model import explode_horizon
from pricecast.forecasting.panel import is_trainable, summarize_windows
from pricecast.functions.dates import date_literal
from pricecast.operators.merging import keep_latest


def replay_drift(
    panel: DataFrame, first_run: date, last_run: date, lookback_days: int, horizon: int
) -> DataFrame:
    """Return the latest replayed ``forecast`` and its ``run_date`` for each series and date.

    Each run trains only on the ``lookback_days`` before its run date. All runs share one summary
    of the panel, which avoids rescanning it for each run.
    """
    if first_run > last_run:
        raise ValueError(
            f"the first run, {first_run}, comes after the last, {last_run}"
        )
    first = date_literal(first_run)
    last = date_literal(last_run)
    history = panel.filter(
        (F.col("ts") >= F.date_sub(first, lookback_days)) & (F.col("ts") < last)
    )
    run_no = F.explode(F.sequence(F.lit(0), F.lit((last_run - first_run).days)))
    windows = (
        history.select("series")
        .distinct()
        .withColumn("run_no", run_no)
        .withColumn("end", F.date_add(first, "run_no"))
        .withColumn("start", F.date_sub("end", lookback_days))
    )
    run_summaries = summarize_windows(history, windows).filter(is_trainable())
    predictions = explode_horizon(run_summaries, horizon).select(
        "series",
        "ts",
        F.col("end").alias("run_date"),
        (F.col("last_value") + F.col("step_no") * drift_slope_from_summary()).alias(
            "forecast"
        ),
    )
    return keep_latest(predictions, ["series", "ts"], "run_date")
