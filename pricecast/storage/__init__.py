"""A layered warehouse of Parquet tables with primary keys, registered in the Spark catalog."""

from pricecast.storage.specs import TableSpec
from pricecast.storage.table import Table, UnfinishedWriteError
from pricecast.storage.warehouse import Layers, Warehouse

__all__ = ["Layers", "Table", "TableSpec", "UnfinishedWriteError", "Warehouse"]
