"""Iterative forecasting methods: exponential smoothing and robust trend fitting.

Each series is shuffled once, as one array, regardless of the number of candidates or passes.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from pricecast.forecasting.kernels import apply_kernel, clipped_trend, smooth
from pricecast.forecasting.panel import collect_sorted_points, summarize

ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
BETAS = (0.01, 0.1, 0.3)


def fit_holt(panel: DataFrame, alpha: float = 0.5, beta: float = 0.1) -> DataFrame:
    """Smooth each series' level with weight ``alpha`` and its slope with weight ``beta``.

    This is Holt's linear method (Holt, 1957), with the slope scaled by the days between points.
    """
    return fit_tuned_holt(panel, [alpha], [beta])


def fit_tuned_holt(
    panel: DataFrame, alphas: Sequence[float] = ALPHAS, betas: Sequence[float] = BETAS
) -> DataFrame:
    """Fit Holt's method per series, grid-searching ``alpha`` and ``beta`` on one-step-ahead error.

    Ties are broken in favor of the smallest weights.
    """
    grid = sorted(product(alphas, betas))
    if not grid or not all(0 <= weight <= 1 for weight in (*alphas, *betas)):
        raise ValueError(
            f"smoothing weights must be from 0 to 1, not {alphas} and {betas}"
        )
    schema = "level double, slope double, alpha double, beta double"
    return (
        summarize(panel, points=collect_sorted_points())
        .withColumn("line", apply_kernel(partial(smooth, grid=grid), "points", schema))
        .select("*", "line.alpha", "line.beta")
    )


def fit_robust_trend(
    panel: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Fit a linear trend that is robust to outliers, using iterative sigma clipping.

    Each pass fits a line and drops points whose residual exceeds ``sigmas`` times the RMS residual,
    until convergence or ``max_passes``. ``removed_count`` is the total number of points dropped.
    """
    if sigmas < 2 or max_passes < 0:
        raise ValueError(
            "sigmas must be at least 2 and max_passes must not be negative"
        )
    kernel = partial(clipped_trend, sigmas=sigmas, max_passes=max_passes)
    schema = "level double, slope double, removed_count bigint"
    return (
        summarize(panel, points=collect_sorted_points())
        .withColumn("line", apply_kernel(kernel, "points", schema))
        .select("*", "line.removed_count")
    )
