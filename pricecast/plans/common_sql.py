"""Shared SQL expressions and CTEs for the plans' DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

SNAPSHOT_RUN_TS = "TIMESTAMP '2025-10-01 06:00:00'"
WINDOW_START = "DATE '2024-10-01'"
CATCH_UP_RUN_TS = "TIMESTAMP '2025-10-09 06:00:00'"
CATCH_UP_WINDOW_START = "DATE '2024-10-09'"

MEASURES = "open, high, low, close, adj_close, volume"


def symbol(column: str) -> str:
    """Return SQL that trims and uppercases a raw symbol, or yields null if it is blank."""
    return f"nullif(upper(regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')), '')"


def trade_date(column: str) -> str:
    """Return SQL that parses the date part of a feed string without time zone conversion."""
    return (
        f"CASE WHEN regexp_full_match({column}, '{_DATE_PATTERN}') AND {column} >= '0001' "
        f"THEN try_cast(left({column}, 10) AS DATE) END"
    )


def parse_price(column: str) -> str:
    """Return SQL that parses a feed string as a finite double, or yields null if it is invalid."""
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    is_finite_number = (
        f"regexp_full_match({column}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr})"
    )
    return f"CASE WHEN {is_finite_number} THEN {cast_expr} END"


def volume(column: str) -> str:
    """Return SQL that parses a feed string as an integer, or yields null if it is invalid."""
    cast_expr = f"try_cast(trim({column}) AS DECIMAL(38, 15))"
    is_integer = f"regexp_full_match({column}, '{_DECIMAL_PATTERN}') AND {cast_expr} = trunc({cast_expr})"
    return f"CASE WHEN {is_integer} THEN try_cast({cast_expr} AS BIGINT) END"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


TYPED_MEASURES = f"""
    {parse_price("open")} AS open, {parse_price("high")} AS high, {parse_price("low")} AS low,
    {parse_price("close")} AS close, {parse_price("adj_close")} AS adj_close, {volume("volume")} AS volume"""

MEASURES_WITHOUT_NAN = f"""
    {nan_to_null("open")} AS open, {nan_to_null("high")} AS high, {nan_to_null("low")} AS low,
    {nan_to_null("close")} AS close, {nan_to_null("adj_close")} AS adj_close, volume"""

MEMBERS_CTE = f"""members AS (
    SELECT DISTINCT * FROM (SELECT list_id, {symbol("symbol")} AS symbol FROM watchlist)
    WHERE symbol IS NOT NULL)"""

IS_WATCHED = "symbol IN (SELECT symbol FROM members)"

REQUESTS_CTE = f"""listed AS (
    SELECT *, unnest(CASE
        WHEN try(json_type(stock_symbols)) = 'ARRAY' THEN try(stock_symbols ->> '$[*]')
        ELSE string_split(stock_symbols, ',') END) AS item
    FROM fetch_runs),
requests AS (
    SELECT batch_id, {symbol("item")} AS symbol, count(*) AS mentions, run_ts,
           run_ts::DATE - coalesce(lookback_days, 365) AS start_date, run_ts::DATE AS end_date
    FROM listed WHERE {symbol("item")} IS NOT NULL GROUP BY ALL)"""

QUOTES_CTE = f"""quotes AS (
    SELECT batch_id, row_ord, {symbol("symbol")} AS symbol,
           {trade_date("quote_date")} AS trade_date, {MEASURES}
    FROM quote_rows)"""

VALID_QUOTES = (
    "SELECT * FROM quotes WHERE symbol IS NOT NULL AND trade_date IS NOT NULL"
)

REQUESTED_QUOTES = """
    SELECT quotes.*, run_ts AS load_ts FROM quotes JOIN requests USING (batch_id, symbol)
    WHERE trade_date >= start_date AND trade_date < end_date"""

LATEST_BARS = """
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY batch_id DESC) = 1"""

LATEST_STAGED_CTE = """latest AS (
    SELECT * FROM staged_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_id DESC) = 1)"""

NORMALIZED_OUTPUT_CTE = """shaped AS (
    SELECT run_id, model_name, run_ts, horizon, replace(series, '"', '') AS symbol,
           ts::DATE AS ts, forecast
    FROM (SELECT DISTINCT * FROM model_output))"""


def cleaned_bars_cte(quotes_query: str) -> str:
    """Build the ``bars`` CTE by cleaning and deduplicating quotes that have a symbol and date."""
    return f"""filled AS (
    SELECT * REPLACE (
        CASE WHEN count(adj_close) OVER (PARTITION BY batch_id, symbol) = 0
             THEN close ELSE adj_close END AS adj_close)
    FROM ({quotes_query})),
bars AS (
    SELECT * FROM (SELECT * REPLACE ({TYPED_MEASURES}) FROM filled) WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, symbol, trade_date ORDER BY row_ord) = 1)"""


def upserted_prices_cte(batch_query: str) -> str:
    """Build the ``prices`` CTE: the stored prices after upserting the rows of ``batch_query``."""
    return f"""batch AS ({batch_query}),
prices AS (
    SELECT * FROM stock_prices ANTI JOIN batch USING (symbol, trade_date)
    UNION ALL BY NAME SELECT * FROM batch)"""


def series(
    prices: str = "stock_prices", start_date: str = WINDOW_START, target: str = "close"
) -> str:
    """Build the ``points`` and ``series`` CTEs.

    ``points`` holds observations from ``start_date`` onward, and ``series`` holds summary
    statistics for each trainable symbol.
    """
    return f"""points AS (
    SELECT symbol, trade_date AS d, trade_date - {start_date} AS x, {target} AS y FROM {prices}
    WHERE trade_date >= {start_date} AND NOT isnan({target})),
series AS (
    SELECT symbol, count(*) AS n, min(d) AS d0, max(d) AS d1, max(x) AS x1,
           arg_min(y, d) AS y0, arg_max(y, d) AS y1, (y1 - y0) / (d1 - d0) AS drift
    FROM points GROUP BY symbol HAVING count(*) >= 2 AND bool_and(isfinite(y)))"""


def horizon_steps(horizon: int = 14) -> str:
    """Build a subquery that generates forecast steps ``h`` from 1 to ``horizon``."""
    return f"(SELECT unnest(generate_series(1, {horizon}))::INTEGER AS h)"


def drift_intervals_query(prices: str) -> str:
    """Build a query for drift forecasts with 95% prediction intervals from a price relation."""
    return f"""
WITH {series(prices)},
changes AS (
    SELECT symbol, y - lag(y) OVER history AS c, x - lag(x) OVER history AS g
    FROM points WINDOW history AS (PARTITION BY symbol ORDER BY x)),
spread AS (
    SELECT symbol, sum(pow(c - drift * g, 2) / g) / nullif(n - 2, 0) AS v
    FROM changes JOIN series USING (symbol) GROUP BY symbol, n)
SELECT symbol, d1 + h AS ts, y1 + h * drift AS predicted_close,
       predicted_close - 1.96 * sqrt(v * h * (1 + h / (d1 - d0))) AS lower_bound,
       predicted_close + 1.96 * sqrt(v * h * (1 + h / (d1 - d0))) AS upper_bound
FROM series JOIN spread USING (symbol), {horizon_steps()}
"""


def final_table_query(prices: str, forecasts: str) -> str:
    """Build a query that unions actual prices and forecasts using the final table's schema."""
    return f"""
    SELECT symbol, trade_date AS ts, 'ACTUAL' AS source, close, NULL::VARCHAR AS model_name
    FROM {prices}
    UNION ALL SELECT symbol, ts, 'FORECAST', predicted_close, model_name FROM {forecasts}"""


def stored_forecasts(model_name: str) -> str:
    """Build a subquery that selects the stored forecasts for one model."""
    return f"(SELECT * FROM forecasts WHERE model_name = '{model_name}')"
