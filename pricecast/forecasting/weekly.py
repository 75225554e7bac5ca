"""Linear trend with day-of-week seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.forecasting.lines import fit_trend, line

# A level estimated from a single point would only fit noise, so the seasonal weight rises
# linearly with the average points per weekday, from 0 at one point to 1 at this many.
TRUSTED_POINTS = 3


def fit_weekly(panel: DataFrame) -> DataFrame:
    """Fit a least-squares model with one slope per series and one level per day of the week.

    The fit uses per-weekday aggregates, so each task shuffles at most seven rows per series.
    ``line`` is the fit for the last date's weekday, and ``weekday_effects`` holds each weekday's
    offset from it, Monday first. Series with few points per weekday are shrunk toward the
    non-seasonal trend.
    """
    day = F.unix_date("ts")
    seasonal_stats = (
        panel.groupBy("series", F.weekday("ts").alias("weekday"))
        .agg(
            F.count("*").alias("points"),
            F.regr_sxy("value", day).alias("sxy"),
            F.regr_sxx("value", day).alias("sxx"),
            F.struct(F.avg(day).alias("day"), F.avg("value").alias("value")).alias(
                "centre"
            ),
        )
        .groupBy("series")
        .agg(
            F.avg("points").alias("points"),
            F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias(
                "slope"
            ),
            F.map_from_entries(F.collect_list(F.struct("weekday", "centre"))).alias(
                "centres"
            ),
        )
    )

    def get_level(weekday: Column) -> Column:
        centroid = F.try_element_at("centres", weekday)
        return centroid.value + F.col("slope") * (
            F.unix_date("last_date") - centroid.day
        )

    def shrink(seasonal: Column, baseline: Column | float = 0.0) -> Column:
        weight = F.least((F.col("points") - 1) / (TRUSTED_POINTS - 1), F.lit(1.0))
        return weight * seasonal + (1 - weight) * baseline

    level = get_level(F.weekday("last_date"))
    trend = F.col("line")
    weekdays = F.lit(list(range(7)))
    fitted_columns = {
        "line": line(shrink(level, trend.level), shrink(F.col("slope"), trend.slope)),
        "weekday_effects": F.transform(
            weekdays, lambda day: shrink(get_level(day) - level)
        ),
    }
    join_condition = F.col("series").eqNullSafe(F.col("patterned"))
    seasonal_stats = seasonal_stats.withColumnRenamed("series", "patterned")
    return (
        fit_trend(panel)
        .join(seasonal_stats, join_condition)
        .withColumns(fitted_columns)
    )
