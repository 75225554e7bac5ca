"""Schemas for all library inputs, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PRICE_MEASURES = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICE_MEASURES, "volume")

BAR_KEY = ("symbol", "trade_date")
FORECAST_KEY = ("symbol", "ts", "model_name")

BARS: Columns = {
    "symbol": "string",
    "trade_date": "date",
    **dict.fromkeys(PRICE_MEASURES, "double"),
    "volume": "bigint",
}
STOCK_PRICES: Columns = {**BARS, "load_ts": "timestamp_ntz"}
STAGED_BARS: Columns = {"load_id": "bigint", **STOCK_PRICES}
LOADED_CLOSES: Columns = {
    name: STAGED_BARS[name] for name in (*BAR_KEY, "close", "load_id")
}

QUOTE_FIELDS: Columns = dict.fromkeys(("symbol", "quote_date", *MEASURES), "string")
QUOTE_ROWS: Columns = {"batch_id": "bigint", "row_ord": "bigint", **QUOTE_FIELDS}
QUOTE_FRAMES: Columns = {
    "frame_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "symbols": "array<string>",
    "header": "array<struct<ticker:string,field:string>>",
    "body": "array<struct<quote_date:string,cells:array<string>>>",
}
LANDED_LINES: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
MALFORMED_LINES: Columns = {"file_name": "string", "malformed_line": "string"}
FETCH_RUNS: Columns = {
    "batch_id": "bigint",
    "run_ts": "timestamp_ntz",
    "stock_symbols": "string",
    "lookback_days": "int",
}

WATCHLIST: Columns = {"list_id": "bigint", "symbol": "string"}
FORECAST_SETTINGS: Columns = {
    "list_id": "bigint",
    "lookback_days": "string",
    "forecast_horizon_days": "string",
    "model_options": "string",
}
FORECASTS: Columns = {
    "symbol": "string",
    "ts": "date",
    "model_name": "string",
    "predicted_close": "double",
    "trained_at": "timestamp_ntz",
    "horizon_d": "int",
    "load_ts": "timestamp_ntz",
}
# Optional adjustments that a forecasting method can add to its linear trend.
LINE_ADJUSTMENTS: Columns = {"weekday_effects": "array<double>"}
MODEL_OUTPUT: Columns = {
    "run_id": "bigint",
    "model_name": "string",
    "run_ts": "timestamp_ntz",
    "horizon": "int",
    "series": "string",
    "ts": "timestamp_ntz",
    "forecast": "double",
}
RUN_ERROR_COLUMNS = ("missing_keys", "bad_forecasts", "bad_horizons", "repeated_keys")


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
