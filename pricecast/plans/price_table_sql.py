"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.price_table`."""

from pricecast.plans import common_sql as sql

_PRICE_COLUMNS = f"symbol, trade_date, {sql.MEASURES}, load_ts"
_CLEANED_STAGED_BARS = (
    f"SELECT symbol, trade_date, {sql.MEASURES_WITHOUT_NAN}, load_ts FROM latest"
)

BOOTSTRAP_LAYERS = """
WITH declared (layer, table_name, row_count, key_size, fields) AS (VALUES
    ('raw', 'stock_prices', (SELECT count(*) FROM stock_prices), 2,
     ['symbol string', 'trade_date date', 'open double', 'high double', 'low double',
      'close double', 'adj_close double', 'volume bigint', 'load_ts timestamp_ntz']),
    ('model', 'forecasts', (SELECT count(*) FROM forecasts), 3,
     ['symbol string', 'ts date', 'model_name string', 'predicted_close double',
      'trained_at timestamp_ntz', 'horizon_d int', 'load_ts timestamp_ntz']),
    ('analytics', 'final_prices_forecast', 0, 3,
     ['symbol string', 'ts date', 'source string', 'close double', 'model_name string',
      'load_ts timestamp_ntz']))
SELECT layer, table_name, split_part(field, ' ', 1) AS column_name,
       split_part(field, ' ', 2) AS data_type, place <= key_size AS in_key,
       in_key OR column_name IN ('predicted_close', 'trained_at', 'horizon_d') AS is_required,
       row_count
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM declared)
"""

UPSERT_BARS = f"""
WITH {sql.LATEST_STAGED_CTE}, {sql.upserted_prices_cte(_CLEANED_STAGED_BARS)} SELECT {_PRICE_COLUMNS} FROM prices
"""

UPSERT_CHANGE_REPORT = f"""
WITH {sql.LATEST_STAGED_CTE},
stacked AS (
    SELECT symbol, trade_date, {sql.MEASURES_WITHOUT_NAN}, true AS is_stored FROM stock_prices
    UNION ALL SELECT symbol, trade_date, {sql.MEASURES_WITHOUT_NAN}, false FROM latest),
days AS (
    SELECT symbol, trade_date, bool_or(is_stored) AS stored, bool_or(NOT is_stored) AS staged,
           count(DISTINCT ({sql.MEASURES})) > 1 AS differs
    FROM stacked GROUP BY ALL)
SELECT symbol, count(*) FILTER (NOT stored) AS inserted, count(*) FILTER (differs) AS changed,
       count(*) FILTER (stored AND staged AND NOT differs) AS unchanged,
       count(*) FILTER (NOT staged) AS untouched, min(trade_date) FILTER (differs) AS first_changed
FROM days GROUP BY symbol
"""

DELETE_BARS_BY_KEY = f"""
SELECT {_PRICE_COLUMNS} FROM stock_prices ANTI JOIN staged_bars USING (symbol, trade_date)
"""

BACKFILL_MISSING_BARS = f"""
WITH {sql.LATEST_STAGED_CTE}
SELECT {_PRICE_COLUMNS} FROM stock_prices
UNION ALL {_CLEANED_STAGED_BARS} ANTI JOIN stock_prices USING (symbol, trade_date)
"""

# Compaction rewrites files without changing any rows.
COMPACT_PRICE_TABLE = BACKFILL_MISSING_BARS

EXPIRE_OLD_BARS = f"""
SELECT symbol, count(*) - count(kept) AS rows_removed, count(kept) AS rows_kept,
       min(kept) AS first_kept, max(kept) AS last_kept
FROM (SELECT symbol, CASE WHEN trade_date >= {sql.WINDOW_START} THEN trade_date END AS kept
      FROM stock_prices)
GROUP BY symbol
"""

BAR_REVISION_HISTORY = f"""
WITH entries AS (
    SELECT symbol, trade_date, NULL AS load_id, {sql.nan_to_null("close")} AS close, load_ts
    FROM stock_prices SEMI JOIN staged_bars USING (symbol, trade_date)
    UNION SELECT symbol, trade_date, load_id, {sql.nan_to_null("close")}, load_ts FROM staged_bars),
marked AS (
    SELECT *, row_number() OVER bar AS entry_no,
           entry_no = 1 OR close IS DISTINCT FROM lag(close) OVER bar AS opens
    FROM entries WINDOW bar AS (PARTITION BY symbol, trade_date ORDER BY load_id NULLS FIRST)),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol, trade_date ORDER BY entry_no) AS n
    FROM marked),
versions AS (
    SELECT symbol, trade_date, n::INTEGER AS version_no, any_value(close) AS close,
           any_value(load_ts) FILTER (opens) AS valid_from, count(*) AS entries
    FROM numbered GROUP BY symbol, trade_date, n)
SELECT symbol, trade_date, version_no, close, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol, trade_date ORDER BY version_no) AS valid_to,
       entries
FROM versions
"""

EXPORT_SORTED_BARS = f"""
SELECT row_number() OVER (ORDER BY symbol, trade_date) AS row_no, trade_date, symbol,
       {sql.MEASURES_WITHOUT_NAN}
FROM stock_prices
"""

_REQUIRED_COLUMNS = {
    "quote_rows": {"symbol": "symbol", "quote_date": "quote_date", "close": "close"},
    "model_output": {
        "series": "series",
        "ts": "ts",
        "forecast": sql.nan_to_null("forecast"),
    },
    "stock_prices": {
        "symbol": "symbol",
        "trade_date": "trade_date",
        "close": sql.nan_to_null("close"),
    },
    "forecasts": {
        **{
            name: name
            for name in ("symbol", "ts", "model_name", "trained_at", "horizon_d")
        },
        "predicted_close": sql.nan_to_null("predicted_close"),
    },
}

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({expr}) AS missing_rows, missing_rows = 0 AS passed
        FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for name, expr in columns.items()
)

CHECK_PRIMARY_KEY = f"""
WITH stacked (check_name, symbol, key_date, amount) AS (
    SELECT 'price_append', symbol, trade_date, close FROM stock_prices
    UNION ALL SELECT 'price_append', symbol, trade_date, close FROM staged_bars
    UNION ALL SELECT 'final_forecasts', symbol, ts, predicted_close FROM forecasts)
SELECT check_name, symbol, key_date, count(*) AS copies,
       count(DISTINCT {sql.nan_to_null("amount")}) AS distinct_values
FROM stacked GROUP BY ALL HAVING count(*) > 1
"""

_HAS_ADJUSTMENT_FACTOR = (
    "isfinite(close) AND isfinite(adj_close) AND close > 0 AND adj_close > 0"
)

RESTATE_ADJUSTED_CLOSES = f"""
WITH pairs AS (
    SELECT symbol, (s.adj_close / s.close) / (p.adj_close / p.close) AS change
    FROM (SELECT DISTINCT * FROM staged_bars WHERE {_HAS_ADJUSTMENT_FACTOR}) s
    JOIN (SELECT * FROM stock_prices WHERE {_HAS_ADJUSTMENT_FACTOR}) p USING (symbol, trade_date)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY symbol)),
ratios AS (
    SELECT symbol AS restated, median(change) AS ratio FROM pairs
    GROUP BY symbol HAVING ratio NOT BETWEEN 0.998 AND 1.002)
SELECT symbol, trade_date, open, high, low, close, adj_close * coalesce(ratio, 1) AS adj_close,
       volume, if(ratio IS NULL, load_ts, {sql.CATCH_UP_RUN_TS}) AS load_ts
FROM stock_prices LEFT JOIN ratios ON restated = symbol AND isfinite(adj_close)
"""
