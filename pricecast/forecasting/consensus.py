"""Ensemble multiple models into one prediction per symbol and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.forecasting.evaluation import compute_accuracy
from pricecast.functions.numeric import is_finite, is_usable_price, nan_to_null

# Lower bound on a model's MSE, as a fraction of the average MSE for the symbol.
_MIN_ERROR = 1e-12


def build_consensus_forecast(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the weighted average of finite predictions for dates after each symbol's last close.

    Each model is weighted by the inverse of its historical MSE for the symbol (Bates and Granger,
    1969), so a model with zero error dominates. A model with no scored forecasts gets the average
    MSE of the symbol's other models; if no model has been scored, all weights are equal.
    ``lowest`` and ``highest`` give the range of the individual predictions.
    """
    closes = prices.filter(is_usable_price("close"))
    last_bars = closes.groupBy("symbol").agg(F.max("trade_date").alias("last_bar"))
    mse = F.col("rmse") ** 2
    relative_mse = F.try_divide(mse, F.avg(mse).over(Window.partitionBy("symbol")))
    floored_mse = F.greatest(
        F.coalesce(nan_to_null(relative_mse), F.lit(1.0)), F.lit(_MIN_ERROR)
    )
    weights = compute_accuracy(forecasts, prices).withColumn("weight", 1 / floored_mse)
    prediction = F.col("predicted_close")
    weight = F.col("weight")
    return (
        forecasts.filter(is_finite(prediction))
        .join(last_bars, "symbol", "left")
        .filter(F.isnull("last_bar") | (F.col("ts") > F.col("last_bar")))
        .join(weights, ["symbol", "model_name"])
        .groupBy("symbol", "ts")
        .agg(
            (F.sum(weight * prediction) / F.sum(weight)).alias("predicted_close"),
            F.count("*").alias("model_count"),
            F.min(prediction).alias("lowest"),
            F.max(prediction).alias("highest"),
        )
    )
