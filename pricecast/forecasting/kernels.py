"""NumPy kernels for the two fits that are sequential within a series, vectorized across series.

Spark groups and sorts the points. Each kernel receives a batch of series as flattened ``days``
and ``values`` arrays, plus the series ``lengths``. Spark's higher-order array aggregations are
interpreted one element at a time and are about 20x slower.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOSS_TOLERANCE = 1e-9
# On an exact line the residuals are floating-point noise, which must not count as outliers.
_MIN_OUTLIER = 1e-6

Results = dict[str, np.ndarray]


def apply_kernel(
    kernel: Callable[..., Results], points_col: str, schema: str
) -> Column:
    """Apply ``kernel`` to sorted point arrays as an Arrow UDF returning a ``schema`` struct."""

    def process_batch(batch: pa.Array) -> pa.Array:
        days, values = (field.to_numpy() for field in batch.flatten().flatten())
        # A series that cannot be fitted yields NaN without affecting other rows.
        with np.errstate(all="ignore"):
            results = kernel(
                batch.value_lengths().to_numpy(), days.astype(float), values
            )
        return pa.StructArray.from_arrays(list(results.values()), names=list(results))

    return F.arrow_udf(process_batch, schema)(points_col)


def smooth(
    lengths: np.ndarray,
    days: np.ndarray,
    values: np.ndarray,
    grid: Sequence[tuple[float, float]],
) -> Results:
    """Run Holt's method for each ``(alpha, beta)``; return each series' first minimum-loss fit."""
    alpha, beta = np.array(grid, dtype=float).T
    start_idx = np.cumsum(lengths) - lengths
    second_idx = start_idx + (lengths > 1)
    initial_slope = (values[second_idx] - values[start_idx]) / (
        days[second_idx] - days[start_idx]
    )
    level = np.outer(values[start_idx], np.ones(len(grid)))
    slope = np.outer(initial_slope, np.ones(len(grid)))
    loss = np.zeros_like(level)

    active_series = np.arange(len(lengths))
    for step in range(1, lengths.max(initial=0)):
        active_series = active_series[lengths[active_series] > step]
        idx = start_idx[active_series, None] + step
        gap = days[idx] - days[idx - 1]
        value = values[idx]
        old_level = level[active_series]
        old_slope = slope[active_series]
        predicted = old_level + gap * old_slope
        new_level = alpha * value + (1 - alpha) * predicted
        loss[active_series] += (value - predicted) ** 2
        slope[active_series] = (
            beta * (new_level - old_level) / gap + (1 - beta) * old_slope
        )
        level[active_series] = new_level

    min_loss = np.fmin.reduce(loss, axis=1, keepdims=True)
    best_idx = np.argmax(loss <= min_loss + _LOSS_TOLERANCE * (1 + min_loss), axis=1)
    fit_idx = np.arange(len(lengths)), best_idx
    return {
        "level": level[fit_idx],
        "slope": slope[fit_idx],
        "alpha": alpha[best_idx],
        "beta": beta[best_idx],
    }


def clipped_trend(
    lengths: np.ndarray,
    days: np.ndarray,
    values: np.ndarray,
    sigmas: float,
    max_passes: int,
) -> Results:
    """Fit least-squares lines, dropping outliers and refitting up to ``max_passes`` times."""
    series_idx = np.repeat(np.arange(len(lengths)), lengths)
    x = days - days[np.cumsum(lengths) - 1][series_idx]
    y = values

    for iteration in range(max_passes + 1):
        count = np.bincount(series_idx)
        mean_x = np.bincount(series_idx, x) / count
        mean_y = np.bincount(series_idx, y) / count
        dx = x - mean_x[series_idx]
        dy = y - mean_y[series_idx]
        slope = np.bincount(series_idx, dx * dy) / np.bincount(series_idx, dx * dx)
        residual = np.abs(dy - slope[series_idx] * dx)
        threshold = np.maximum(
            sigmas * np.sqrt(np.bincount(series_idx, residual**2) / count), _MIN_OUTLIER
        )
        is_inlier = ~(residual > threshold[series_idx])
        if iteration == max_passes or is_inlier.all():
            break
        series_idx = series_idx[is_inlier]
        x = x[is_inlier]
        y = y[is_inlier]

    removed_count = (lengths - count).astype(np.int64)
    return {
        "level": mean_y - slope * mean_x,
        "slope": slope,
        "removed_count": removed_count,
    }
