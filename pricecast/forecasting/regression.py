"""Linear regression models pooled across all series."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.functions.numeric import clip, is_usable_price

# Features are treated as collinear if their scaled Gram matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients by term; all are ``None`` if the fit has no unique solution."""

    coefficients: dict[str, float | None]
    example_count: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``coefficient`` and the ``example_count``."""
        terms = (
            F.struct(
                F.lit(term).alias("term"),
                F.lit(value).cast("double").alias("coefficient"),
            )
            for term, value in self.coefficients.items()
        )
        count = F.lit(self.example_count).cast("bigint").alias("example_count")
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*terms)), count)

    @classmethod
    def from_frame(cls, terms: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by :meth:`to_frame`."""
        rows = terms.collect()
        if not rows:
            raise ValueError("no model is stored here")
        return cls({row.term: row.coefficient for row in rows}, rows[0].example_count)


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    ridge_penalty: float = 0.0,
) -> LinearModel:
    """Regress ``target`` on a few ``features``; for an intercept, include a column of ones.

    A single aggregation sums the pairwise column products, and only that small matrix is solved
    on the driver. Unlike MLlib's estimator, this detects rank deficiency and accepts empty
    input. ``ridge_penalty`` is the weight, as a number of examples, of the prior that every
    coefficient is zero.
    """
    sums = F.array(*product_sums(features, target))
    ((count, sums),) = examples.agg(F.count(target), sums).collect()
    return solve(features, count, sums, ridge_penalty)


def product_sums(features: Sequence[str], target: str) -> list[Column]:
    """Return the sums of pairwise products for :func:`solve`. They are additive across groups."""
    pairs = combinations_with_replacement([*features, target], 2)
    return [F.expr(f"sum(`{left}` * `{right}`)") for left, right in pairs]


def solve(
    features: Sequence[str],
    count: int,
    sums: Sequence[float],
    ridge_penalty: float = 0.0,
) -> LinearModel:
    """Solve the normal equations from the :func:`product_sums` of ``count`` examples.

    Returns the same model as :func:`fit_least_squares`.
    """
    upper_indices = np.triu_indices(len(features) + 1)
    moments = np.zeros((len(features) + 1,) * 2)
    moments[upper_indices] = moments.T[upper_indices] = sums if count else 0.0
    scale = np.sqrt(moments.diagonal()[:-1])
    scale[scale == 0] = 1.0
    gram = moments[:-1, :-1] / np.outer(scale, scale)
    gram += np.eye(len(features)) * ridge_penalty / max(count, 1)
    if np.linalg.eigvalsh(gram)[0] < _RANK_TOLERANCE:
        return LinearModel(dict.fromkeys(features), count)
    coefficients = np.linalg.solve(gram, moments[:-1, -1] / scale) / scale
    return LinearModel(dict(zip(features, coefficients.tolist(), strict=True)), count)


def fit_pooled_autoregression(
    panel: DataFrame, lags: int = 3, limit: float = 0.2
) -> LinearModel:
    """Fit one autoregressive model of order ``lags`` to the log returns of all series.

    Returns are clipped to ``[-limit, limit]`` so stock splits and bad ticks don't dominate the fit.
    """
    series_window = Window.partitionBy("series").orderBy("ts")
    lag_features = {
        f"lag_{lag}": F.lag("change", lag).over(series_window)
        for lag in range(1, lags + 1)
    }
    examples = (
        panel.filter(is_usable_price("value"))
        .withColumn(
            "change", F.log("value") - F.log(F.lag("value").over(series_window))
        )
        .withColumn("change", clip(F.col("change"), limit))
        .withColumns({"intercept": F.lit(1.0), **lag_features})
        .dropna(subset=list(lag_features))
    )
    return fit_least_squares(examples, ["intercept", *lag_features], "change")
