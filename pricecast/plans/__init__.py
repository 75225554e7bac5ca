"""Predefined jobs and reports over a dataset, each a function of ``(spark, data_dir)``.

Plans never modify the input dataset. A plan that writes to a table uses a copy in a scratch
warehouse under ``spark.checkpoint.dir``, then reads that copy back and returns it.

Each module has a companion ``<module>_sql`` with an independent reference implementation in
DuckDB SQL; the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricecast.plans import (
    evaluation,
    feed_quality,
    forecasts,
    ingest,
    model_runs,
    price_history,
    price_table,
    publishing,
    streams,
)

_MODULES = (
    ingest,
    feed_quality,
    price_table,
    price_history,
    forecasts,
    model_runs,
    evaluation,
    publishing,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions keyed by name, in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
