"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.ingest`."""

from pricecast.plans import common_sql as sql

_PRICE_COLUMNS = f"symbol, trade_date, {sql.MEASURES}, load_ts"

INGEST_PRICES = f"""
WITH {sql.REQUESTS_CTE}, {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.REQUESTED_QUOTES)},
{sql.upserted_prices_cte(sql.LATEST_BARS)}
SELECT {_PRICE_COLUMNS} FROM prices
"""

_LATEST_DAY_FILTER = "AND end_date = (SELECT max(run_ts)::DATE FROM fetch_runs)"

INGEST_PRICES_REPLACE = f"""
WITH {sql.REQUESTS_CTE}, {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(f"{sql.REQUESTED_QUOTES} {_LATEST_DAY_FILTER}")}
SELECT {_PRICE_COLUMNS} FROM ({sql.LATEST_BARS})
"""

CLEAN_BARS = f"""
WITH {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.VALID_QUOTES)}
SELECT batch_id, symbol, trade_date, {sql.MEASURES} FROM bars
"""

WATCHLIST_PARSE = f"""
WITH {sql.REQUESTS_CTE} SELECT batch_id, symbol, mentions, start_date, end_date FROM requests
"""


def _header_position(*fields: str) -> str:
    candidates = (
        name for field in fields for name in (f"symbol || '_{field}'", f"'{field}'")
    )
    return (
        f"coalesce({', '.join(f'list_position(names, {name})' for name in candidates)})"
    )


_FRAME_LAYOUTS_CTE = f"""asked AS (
    SELECT DISTINCT frame_id, {sql.symbol("item")} AS symbol
    FROM (SELECT frame_id, unnest(symbols) AS item FROM quote_frames)),
named AS (
    SELECT *, [concat_ws('_', nullif(c.ticker, ''), nullif(c.field, '')) FOR c IN header] AS names
    FROM quote_frames),
layouts AS (
    SELECT frame_id, fetched_at, symbol, names, body,
           {_header_position("Open")} AS open, {_header_position("High")} AS high, {_header_position("Low")} AS low,
           {_header_position("Close")} AS close, {_header_position("Adj Close", "Adj_Close")} AS adj_close,
           {_header_position("Volume")} AS volume
    FROM asked JOIN named USING (frame_id) WHERE symbol IS NOT NULL)"""

INGEST_WIDE_FRAMES = f"""
WITH {_FRAME_LAYOUTS_CTE},
quotes AS (
    SELECT frame_id AS batch_id, fetched_at AS load_ts, symbol, row_ord,
           {sql.trade_date("line.quote_date")} AS trade_date,
           line.cells[open] AS open, line.cells[high] AS high, line.cells[low] AS low,
           line.cells[close] AS close, line.cells[adj_close] AS adj_close,
           line.cells[volume] AS volume
    FROM (SELECT *, unnest(body) AS line, generate_subscripts(body, 1) AS row_ord FROM layouts)),
{sql.cleaned_bars_cte(sql.VALID_QUOTES)}, {sql.upserted_prices_cte(sql.LATEST_BARS)}
SELECT {_PRICE_COLUMNS} FROM prices
"""

RESOLVE_FRAME_COLUMNS = f"""
WITH {_FRAME_LAYOUTS_CTE}
SELECT frame_id, symbol, measure, names[place] AS source_column,
       len([line FOR line IN body IF line.cells[place] IS NOT NULL]) AS filled_cells
FROM layouts UNPIVOT INCLUDE NULLS (place FOR measure IN ({sql.MEASURES}))
"""

_NESTED_QUOTES = " UNION ALL BY NAME ".join(
    f"SELECT download_id, row_ord, quote_date, '{name.upper()}' AS symbol, {name}.* "
    "FROM quotes_nested"
    for name in ("qzindx", "vortqk", "kelwnz", "duxbrt")
)


def _nested_bars_query(predicate: str) -> str:
    return f"""
WITH quotes AS (
    SELECT download_id, row_ord, symbol, {sql.trade_date("quote_date")} AS trade_date,
           {sql.MEASURES_WITHOUT_NAN}
    FROM ({_NESTED_QUOTES})),
counted AS (
    SELECT *, count(adj_close) OVER (PARTITION BY download_id, symbol) AS adjusted
    FROM quotes WHERE {predicate})
SELECT download_id, symbol, trade_date, open, high, low, close,
       CASE WHEN adjusted = 0 THEN close ELSE adj_close END AS adj_close,
       CASE WHEN volume = floor(volume) THEN try_cast(volume AS BIGINT) END AS volume
FROM counted WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY download_id, symbol, trade_date ORDER BY row_ord) = 1
"""


CLEAN_NESTED_QUOTES = _nested_bars_query("trade_date IS NOT NULL")

_WATCHED_IN_WINDOW_FILTER = f"""{sql.IS_WATCHED} AND trade_date >= {sql.CATCH_UP_WINDOW_START}
    AND trade_date < ({sql.CATCH_UP_RUN_TS})::DATE"""

INGEST_WIDE_TABLE = f"""
WITH {sql.MEMBERS_CTE},
bars AS (
    SELECT *, download_id AS batch_id, {sql.CATCH_UP_RUN_TS} AS load_ts
    FROM ({_nested_bars_query(_WATCHED_IN_WINDOW_FILTER)})),
{sql.upserted_prices_cte(sql.LATEST_BARS)}
SELECT {_PRICE_COLUMNS} FROM prices
"""

_FIELDS = ("symbol", "quote_date", *sql.MEASURES.split(", "))


def _watched_quotes_query(source_query: str) -> str:
    return f"""
WITH {sql.MEMBERS_CTE},
typed AS (
    SELECT file_name, {sql.symbol("symbol")} AS symbol,
           {sql.trade_date("quote_date")} AS trade_date, {sql.TYPED_MEASURES}
    FROM ({source_query}))
SELECT * FROM typed
WHERE {sql.IS_WATCHED} AND trade_date >= {sql.WINDOW_START}
  AND trade_date < ({sql.SNAPSHOT_RUN_TS})::DATE
"""


_CSV_FIELDS = ", ".join(
    f"""trim(cells[{i}], '"') AS {name}""" for i, name in enumerate(_FIELDS, 1)
)

CSV_LINES = f"""
    SELECT file_name, line_no, {_CSV_FIELDS}
    FROM (SELECT *, regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1) AS cells
          FROM landed_lines WHERE file_name LIKE '%.csv' AND line_no > 1)
    WHERE len(cells) = 8"""

SCAN_CSV_QUOTES = _watched_quotes_query(CSV_LINES)

_JSON_FIELDS = ", ".join(f"try(line_text ->> '{name}') AS {name}" for name in _FIELDS)

JSON_LINES = f"""
    SELECT file_name, line_no, {_JSON_FIELDS} FROM landed_lines
    WHERE file_name LIKE '%.jsonl' AND try(json_type(line_text)) = 'OBJECT'"""

SCAN_JSON_QUOTES = _watched_quotes_query(JSON_LINES)
