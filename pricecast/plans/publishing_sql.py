"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.publishing`."""

from pricecast.plans import common_sql as sql

_PRICES_WITH_DRIFT_FORECASTS = sql.final_table_query(
    "stock_prices", sql.stored_forecasts("DRIFT")
)


def _forecast_and_publish_query(prices_table: str, start_date: str, run_ts: str) -> str:
    return f"""{sql.MEMBERS_CTE}, {sql.series(prices_table, start_date)},
fresh AS (
    SELECT symbol, d1 + h AS ts, y1 + h * drift AS predicted_close, 'DRIFT' AS model_name
    FROM series, {sql.horizon_steps()} WHERE {sql.IS_WATCHED}),
merged AS (
    SELECT * FROM {sql.stored_forecasts("DRIFT")} ANTI JOIN fresh USING (symbol, ts)
    UNION ALL BY NAME SELECT * FROM fresh)
SELECT *, {run_ts} AS load_ts FROM ({sql.final_table_query(prices_table, "merged")})
WHERE {sql.IS_WATCHED} AND EXISTS (SELECT * FROM fresh)"""


PREVIEW_FINAL = f"WITH {_forecast_and_publish_query('stock_prices', sql.WINDOW_START, sql.SNAPSHOT_RUN_TS)}"

PRICES_WITH_FORECAST = PREVIEW_FINAL

DAILY_RUN = f"""
WITH {sql.REQUESTS_CTE}, {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.REQUESTED_QUOTES)},
{sql.upserted_prices_cte(sql.LATEST_BARS)},
{_forecast_and_publish_query("prices", sql.CATCH_UP_WINDOW_START, sql.CATCH_UP_RUN_TS)}
"""

PUBLISH_FINAL = f"""
WITH {sql.MEMBERS_CTE}
SELECT *, {sql.SNAPSHOT_RUN_TS} AS load_ts FROM ({_PRICES_WITH_DRIFT_FORECASTS}) WHERE {sql.IS_WATCHED}
"""

VALIDATED_PUBLISH = f"""
WITH {sql.MEMBERS_CTE},
earlier AS (
    SELECT *, {sql.SNAPSHOT_RUN_TS} AS load_ts
    FROM ({sql.final_table_query("stock_prices", sql.stored_forecasts("LEARNED"))}) WHERE {sql.IS_WATCHED}),
later AS (
    SELECT *, {sql.SNAPSHOT_RUN_TS} + INTERVAL 1 HOUR AS load_ts
    FROM ({sql.final_table_query("stock_prices", "forecasts")}) WHERE {sql.IS_WATCHED}),
collisions AS (SELECT symbol, ts, source FROM later GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM earlier WHERE EXISTS (SELECT * FROM collisions)
UNION ALL SELECT * FROM later WHERE NOT EXISTS (SELECT * FROM collisions)
"""

PUBLISH_PER_WATCHLIST = f"""
WITH {sql.MEMBERS_CTE} SELECT * FROM members JOIN ({_PRICES_WITH_DRIFT_FORECASTS}) USING (symbol)
"""

PRICE_TIMELINE = f"""
WITH {sql.MEMBERS_CTE},
actuals AS (SELECT *, trade_date AS ts FROM stock_prices WHERE isfinite(close)),
newest AS (
    SELECT * FROM forecasts ANTI JOIN actuals USING (symbol, ts) WHERE isfinite(predicted_close)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY trained_at DESC, model_name) = 1)
SELECT symbol, ts, close, source, model_name FROM ({sql.final_table_query("actuals", "newest")})
WHERE {sql.IS_WATCHED}
"""

WATCHLIST_COVERAGE = f"""
WITH {sql.MEMBERS_CTE},
stacked AS (
    SELECT * FROM members
    UNION ALL BY NAME SELECT symbol, trade_date FROM stock_prices
    UNION ALL BY NAME SELECT symbol, ts FROM forecasts)
SELECT symbol, count(list_id) AS list_count, count(trade_date) AS bar_count,
       count(ts) AS forecast_count, max(trade_date) AS last_bar, max(ts) AS last_forecast,
       CASE WHEN list_count = 0 THEN 'unwatched' WHEN bar_count = 0 THEN 'no_bars'
            WHEN last_bar < ({sql.SNAPSHOT_RUN_TS})::DATE - 7 THEN 'stale'
            WHEN last_forecast IS NULL OR last_forecast <= last_bar THEN 'no_forecast'
            ELSE 'ok' END AS status
FROM stacked GROUP BY symbol
"""

TOP_EXPECTED_MOVERS = f"""
WITH {sql.MEMBERS_CTE},
closes AS (
    SELECT symbol, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
    FROM stock_prices WHERE isfinite(close) AND close > 0 GROUP BY symbol),
moves AS (
    SELECT *, predicted_close / last_close - 1 AS expected_return
    FROM closes JOIN {sql.stored_forecasts("DRIFT")} USING (symbol)
    WHERE ts > last_date AND isfinite(predicted_close)
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol))
SELECT list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY abs(expected_return) DESC, symbol)::INTEGER
           AS rank_no,
       symbol, last_close, ts, predicted_close, expected_return
FROM members JOIN moves USING (symbol) QUALIFY rank_no <= 3
"""

WATCHLIST_COMOVEMENT = f"""
WITH {sql.MEMBERS_CTE},
returns AS (
    SELECT symbol, trade_date, lag(trade_date) OVER history AS previous,
           adj_close / lag(adj_close) OVER history - 1 AS own
    FROM stock_prices
    WHERE trade_date >= {sql.WINDOW_START} AND isfinite(adj_close) AND adj_close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)),
compared AS (
    SELECT *, avg(own) OVER (
        PARTITION BY list_id, trade_date, previous
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM members JOIN returns USING (symbol))
SELECT list_id, symbol, count(*) AS return_count,
       if(least(stddev(own), stddev(rest)) >= 1e-9, corr(own, rest), NULL) AS correlation
FROM compared WHERE rest IS NOT NULL GROUP BY list_id, symbol HAVING count(*) > 1
"""
