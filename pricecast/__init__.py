"""Ingest daily price quotes, forecast every series and publish both, on Apache Spark."""

from pricecast.settings import RunSettings
from pricecast.storage import Layers, Warehouse

__all__ = ["Layers", "RunSettings", "Warehouse"]
