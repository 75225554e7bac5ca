"""DuckDB reference queries for :mod:`pricecast.plans.feed_quality`."""

from pricecast.plans import common_sql as sql

QUARANTINE_QUOTES = f"""
WITH judged AS (
    SELECT *, {sql.symbol("symbol")} AS name, {sql.trade_date("quote_date")} AS day,
           CASE WHEN name IS NULL THEN 'no_symbol' WHEN day IS NULL THEN 'bad_date'
                WHEN close IS NULL THEN 'no_close'
                WHEN {sql.parse_price("close")} IS NULL THEN 'bad_close' END AS fault
    FROM (SELECT DISTINCT * FROM quote_rows))
SELECT batch_id, row_ord, coalesce(fault, 'duplicate') AS reason,
       symbol AS raw_symbol, quote_date AS raw_date, close AS raw_close
FROM judged
QUALIFY fault IS NOT NULL
     OR row_number() OVER (PARTITION BY batch_id, name, day, fault ORDER BY row_ord) > 1
"""

FEED_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT batch_id, measure, cell,
           CASE WHEN measure = 'volume' THEN {sql.volume("cell")} ELSE {sql.parse_price("cell")} END AS n
    FROM (SELECT DISTINCT * FROM quote_rows)
    UNPIVOT INCLUDE NULLS (cell FOR measure IN ({sql.MEASURES})))
SELECT run_ts::DATE AS run_date, measure, count(*) AS total_rows,
       count(*) - count(cell) AS null_rows, count(cell) - count(n) AS unreadable_rows,
       count(*) FILTER (n < 0) AS negative_rows, count(n) / count(*) AS usable_share
FROM cells JOIN fetch_runs USING (batch_id) GROUP BY ALL
"""

MISSING_REQUESTED_SYMBOLS = f"""
WITH {sql.REQUESTS_CTE}, {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.REQUESTED_QUOTES)}
SELECT batch_id, symbol, count(DISTINCT row_ord) AS rows_received,
       CASE WHEN batch_id NOT IN (SELECT batch_id FROM quote_rows) THEN 'empty_download'
            WHEN count(row_ord) = 0 THEN 'not_returned' ELSE 'unusable' END AS reason
FROM (SELECT * FROM requests ANTI JOIN bars USING (batch_id, symbol))
LEFT JOIN quotes USING (batch_id, symbol)
GROUP BY batch_id, symbol
"""

INGEST_LOAD_SUMMARY = f"""
WITH {sql.REQUESTS_CTE}, {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.REQUESTED_QUOTES)},
added AS (
    SELECT * FROM bars ANTI JOIN stock_prices USING (symbol, trade_date)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY batch_id) = 1),
counted AS (
    SELECT batch_id,
           (SELECT count(*) FROM quote_rows q WHERE q.batch_id = r.batch_id) AS rows_fetched,
           (SELECT count(*) FROM bars b WHERE b.batch_id = r.batch_id) AS rows_loaded,
           (SELECT count(*) FROM added a WHERE a.batch_id = r.batch_id) AS rows_new
    FROM fetch_runs r)
SELECT batch_id, CASE WHEN rows_loaded = 0 THEN 'skipped' ELSE 'loaded' END AS status,
       rows_fetched, rows_loaded, rows_new,
       ((SELECT count(*) FROM stock_prices) + sum(rows_new) OVER (ORDER BY batch_id))::BIGINT
           AS table_rows
FROM counted
"""

FEED_CORRECTION_AGES = f"""
WITH {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.VALID_QUOTES)},
versions AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY batch_id) AS earlier
    FROM bars)
SELECT (run_ts::DATE - trade_date)::INTEGER AS age_days, count(*) AS refetched,
       count(*) FILTER (close <> earlier) AS corrected, corrected / refetched AS corrected_share
FROM versions JOIN fetch_runs USING (batch_id) WHERE earlier IS NOT NULL GROUP BY age_days
"""

EXACT_FEED_CARDINALITY = f"""
WITH {sql.QUOTES_CTE}
SELECT coalesce(day::VARCHAR, 'ALL') AS run_day, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, trade_date)) AS bars
FROM (SELECT *, run_ts::DATE AS day FROM ({sql.VALID_QUOTES}) JOIN fetch_runs USING (batch_id))
GROUP BY ROLLUP (day)
"""

EXACT_SYMBOL_COUNTS = f"""
WITH {sql.QUOTES_CTE} SELECT symbol, count(*) FROM quotes WHERE symbol IS NOT NULL GROUP BY symbol
"""
