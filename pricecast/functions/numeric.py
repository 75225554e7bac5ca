"""Predicates and conversions for double columns.

Spark treats NaN as non-null and greater than infinity, so it passes both ``close > 0`` and
``close IS NOT NULL``. These helpers make the intended checks explicit.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = 2.0**63


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def is_usable_price(column: str) -> Column:
    """Return true for finite, positive values, which are safe to divide by or take the log of."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))


def whole_or_null(value: Column) -> Column:
    """Cast a double to a bigint, returning null if it is fractional or overflows 64 bits."""
    return F.when(
        (F.rint(value) == value) & (value < _LONG_LIMIT), value.try_cast("bigint")
    )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
