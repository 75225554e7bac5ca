"""Warehouse table specifications."""

import re
from dataclasses import dataclass

from pricecast import schemas

# ID of a row's source batch, load or run, so late-arriving data cannot overwrite newer data.
DELIVERY_ID_COLUMN = "delivery_id"
BUCKET_COLUMN = "bucket"


def validate_identifier(name: str) -> str:
    """Check that ``name`` is a safe SQL identifier and directory name, and return it lowercased."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Attributes:
        layer: ``raw``, ``model`` or ``analytics``.
        name: the table's name within its layer.
        columns: the declared columns.
        key: the primary key columns, which are non-nullable.
        also_required: additional non-nullable columns.
        dated_by: the key column used for date partitioning, if any. Because it is part of the
            key, an update never moves a row to another partition.
        period: the partition granularity, ``month`` or ``day``; also the partition column name.
        bucketed_by: the key column hashed to split each period into buckets, if any.
        tracks_delivery: whether the table includes ``DELIVERY_ID_COLUMN``.
    """

    layer: str
    name: str
    columns: schemas.Columns
    key: tuple[str, ...]
    also_required: tuple[str, ...] = ()
    dated_by: str | None = None
    period: str = "month"
    bucketed_by: str | None = None
    tracks_delivery: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", validate_identifier(self.name))
        if non_key_columns := {self.dated_by, self.bucketed_by} - {None, *self.key}:
            raise ValueError(
                f"only key columns can partition a table, not {non_key_columns}"
            )
        if self.period not in ("month", "day"):
            raise ValueError(f"period must be 'month' or 'day', not {self.period!r}")

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return (*self.key, *self.also_required)

    @property
    def partitioned_by(self) -> tuple[str, ...]:
        """The partition columns, in directory order.

        Every table has at least one bucket partition: Spark overwrites a partition only after all
        tasks have succeeded, but deletes an unpartitioned table before they start.
        """
        return (self.period, BUCKET_COLUMN) if self.dated_by else (BUCKET_COLUMN,)

    @property
    def stored_columns(self) -> schemas.Columns:
        """The declared columns followed by internal delivery tracking and partition columns."""
        delivery_columns = (
            {DELIVERY_ID_COLUMN: "bigint"} if self.tracks_delivery else {}
        )
        period_columns = {self.period: "date"} if self.dated_by else {}
        return {
            **self.columns,
            **delivery_columns,
            **period_columns,
            BUCKET_COLUMN: "int",
        }


PRICES = TableSpec(
    layer="raw",
    name="stock_prices",
    columns=schemas.STOCK_PRICES,
    key=schemas.BAR_KEY,
    dated_by="trade_date",
    bucketed_by="symbol",
    tracks_delivery=True,
)
FORECASTS = TableSpec(
    layer="model",
    name="forecasts",
    columns=schemas.FORECASTS,
    key=schemas.FORECAST_KEY,
    also_required=("predicted_close", "trained_at", "horizon_d"),
    dated_by="ts",
    bucketed_by="symbol",
    tracks_delivery=True,
)

_PUBLISHED_COLUMNS = {
    "symbol": "string",
    "ts": "date",
    "source": "string",
    "close": "double",
    "model_name": "string",
}
FINAL = TableSpec(
    layer="analytics",
    name="final_prices_forecast",
    columns={**_PUBLISHED_COLUMNS, "load_ts": "timestamp_ntz"},
    key=("symbol", "ts", "source"),
    dated_by="ts",
    bucketed_by="symbol",
    tracks_delivery=True,
)
FINAL_PER_WATCHLIST = TableSpec(
    layer="analytics",
    name="watchlist_prices_forecast",
    columns={"list_id": "bigint", **_PUBLISHED_COLUMNS},
    key=("list_id", *FINAL.key),
)
REJECTED_QUOTES = TableSpec(
    layer="raw",
    name="rejected_quotes",
    columns={**schemas.QUOTE_ROWS, "reason": "string"},
    key=("batch_id", "row_ord"),
)
REJECTED_RUNS = TableSpec(
    layer="model",
    name="rejected_runs",
    columns=dict.fromkeys(
        ("run_id", "row_count", "series_count", *schemas.RUN_ERROR_COLUMNS), "bigint"
    ),
    key=("run_id",),
)

CORE_TABLES = (PRICES, FORECASTS, FINAL)


def build_series_model_spec(model_name: str, series_type: str) -> TableSpec:
    """Build the table spec for a model that fits one linear trend per series."""
    columns = {
        "series": series_type,
        "model_name": "string",
        "target": "string",
        "lookback_days": "int",
        "trained_at": "timestamp_ntz",
        "status": "string",
        "observations": "bigint",
        "first_date": "date",
        "last_date": "date",
        "last_value": "double",
        "level": "double",
        "slope": "double",
        **schemas.LINE_ADJUSTMENTS,
    }
    return TableSpec("model", f"{model_name}_model", columns, key=("series",))


def build_pooled_model_spec(model_name: str) -> TableSpec:
    """Build the table spec for the coefficients of a linear model pooled across all series."""
    columns = {"term": "string", "coefficient": "double", "example_count": "bigint"}
    return TableSpec("model", f"{model_name}_weights", columns, key=("term",))
