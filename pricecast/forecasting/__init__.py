"""Forecasting for millions of daily time series.

A *panel* holds the input series. :func:`fit` produces a *model* with one row per series, and
:func:`predict` forecasts any horizon from that row without rereading the panel.
"""

from pricecast.forecasting.model import (
    METHODS,
    fit,
    forecast,
    forecast_weekdays,
    predict,
)
from pricecast.forecasting.panel import daily_panel, price_panel

__all__ = [
    "METHODS",
    "daily_panel",
    "fit",
    "forecast",
    "forecast_weekdays",
    "predict",
    "price_panel",
]
