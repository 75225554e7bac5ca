"""Forecast many watchlists at once, each with its own settings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting.lines import drift_slope_from_summary
from pricecast.forecasting.model import explode_horizon
from pricecast.forecasting.panel import is_trainable, summarize_windows
from pricecast.functions.dates import date_literal
from pricecast.functions.json_text import parse_json
from pricecast.operators.skew import salted_join
from pricecast.operators.watchlists import get_watchlist_members
from pricecast.session import materialize
from pricecast.settings import DEFAULT_HORIZON, DEFAULT_LOOKBACK_DAYS


def parse_settings(settings: DataFrame) -> DataFrame:
    """Parse each watchlist's settings into ``lookback``, ``horizon``, ``is_naive`` and ``aborts``.

    A missing numeric setting uses its default, while an invalid one sets ``is_valid`` to false.
    Options that are not a well-formed JSON object are treated as unset.
    """
    options = parse_json(
        F.col("model_options"), "struct<method:string,on_error:string>"
    )
    parsed_settings = settings.withColumn("options", options).select(
        "list_id",
        _parse_day_count("lookback_days", DEFAULT_LOOKBACK_DAYS).alias("lookback"),
        _parse_day_count("forecast_horizon_days", DEFAULT_HORIZON).alias("horizon"),
        F.col("options.method").eqNullSafe("naive").alias("is_naive"),
        F.col("options.on_error").eqNullSafe("abort").alias("aborts"),
    )
    return parsed_settings.withColumn(
        "is_valid", F.isnotnull("lookback") & F.isnotnull("horizon")
    )


def forecast_watchlists(
    panel: DataFrame, watchlist: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Forecast each watchlist, skipping any that has an invalid series and is set to abort."""
    summaries = materialize(
        _summarize_watchlist_series(
            panel, watchlist, parse_settings(settings), run_date
        )
    )
    aborted = (
        summaries.filter(F.col("aborts") & _is_invalid_series())
        .select("list_id")
        .distinct()
    )
    eligible_series = salted_join(
        summaries.filter(is_trainable()),
        aborted,
        ["list_id"],
        spread_by=["series"],
        how="left_anti",
    )
    slope = F.when(F.col("is_naive"), 0.0).otherwise(drift_slope_from_summary())
    return explode_horizon(eligible_series, F.col("horizon")).select(
        "list_id",
        F.col("series").alias("symbol"),
        "ts",
        (F.col("last_value") + F.col("step_no") * slope).alias("predicted_close"),
        F.when(F.col("is_naive"), "NAIVE").otherwise("DRIFT").alias("model_name"),
    )


def get_watchlist_status(
    panel: DataFrame, watchlist: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Report whether each watchlist's run would succeed, be skipped or fail, with its counts."""
    parsed_settings = parse_settings(settings)
    counts = (
        _summarize_watchlist_series(panel, watchlist, parsed_settings, run_date)
        .groupBy("list_id")
        .agg(
            F.sum("observations").alias("training_rows"),
            F.count_if(is_trainable()).alias("good_series"),
            F.count_if(_is_invalid_series()).alias("bad_series"),
        )
    )
    status = (
        F.when(~F.col("is_valid"), "bad_settings")
        .when(F.col("training_rows") == 0, "no_training_data")
        .when(F.col("aborts") & (F.col("bad_series") > 0), "aborted")
        .when(F.col("good_series") == 0, "no_forecast")
        .otherwise("ok")
    )
    forecast_rows = F.when(
        status == "ok", F.col("good_series") * F.col("horizon")
    ).otherwise(0)
    return (
        parsed_settings.join(counts, "list_id", "left")
        .fillna(0)
        .select(
            "list_id",
            status.alias("status"),
            "training_rows",
            "good_series",
            "bad_series",
            forecast_rows.alias("forecast_rows"),
        )
    )


def _summarize_watchlist_series(
    panel: DataFrame, watchlist: DataFrame, parsed_settings: DataFrame, run_date: date
) -> DataFrame:
    """Return the settings and training data summary for each symbol in each valid watchlist.

    Summaries are shared: a symbol is summarized once per distinct lookback, not once per watchlist.
    """
    members = materialize(
        get_watchlist_members(watchlist)
        .withColumnRenamed("symbol", "series")
        .join(parsed_settings.filter("is_valid"), "list_id")
        .withColumn("start", F.date_sub(date_literal(run_date), "lookback"))
    )
    windows = members.select(
        "series", "start", F.lit(None).cast("date").alias("end")
    ).distinct()
    summaries = summarize_windows(panel, windows)
    return salted_join(members, summaries, ["series", "start"], spread_by=["list_id"])


def _is_invalid_series() -> Column:
    """Return true for a non-empty, untrainable series. Empty series never abort a watchlist."""
    return (F.col("observations") > 0) & ~is_trainable()


def _parse_day_count(name: str, default: int) -> Column:
    text = F.col(name)
    day_count = F.when(text.rlike(r"\A *\d{1,5} *\z"), text.try_cast("int"))
    return F.when(text.isNull(), default).when(day_count >= 1, day_count)
