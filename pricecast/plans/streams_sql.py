"""Batch DuckDB SQL equivalents of the streaming plans in :mod:`pricecast.plans.streams`."""

from pricecast.plans import common_sql as sql
from pricecast.plans.model_runs_sql import MERGE_FORECASTS

_UPSERTED_STAGED_CTE = (
    f"{sql.LATEST_STAGED_CTE}, {sql.upserted_prices_cte('SELECT * FROM latest')}"
)

STREAM_INGEST_PRICES = f"""
WITH {sql.QUOTES_CTE}, {sql.cleaned_bars_cte(sql.VALID_QUOTES)}, {sql.upserted_prices_cte(sql.LATEST_BARS)}
SELECT symbol, trade_date, {sql.MEASURES}, batch_id FROM prices
"""

STREAM_MERGE_FORECASTS = MERGE_FORECASTS

STREAM_FORECAST_REFRESH = f"""
WITH {sql.MEMBERS_CTE}, {_UPSERTED_STAGED_CTE}, {sql.series("prices", sql.CATCH_UP_WINDOW_START)}
SELECT symbol, d1 + h AS ts, y1 + h * drift AS predicted_close, d1 AS last_date, n AS observations
FROM series, {sql.horizon_steps()} WHERE {sql.IS_WATCHED}
"""

STREAM_PUBLISH_FINAL = f"""
WITH {sql.MEMBERS_CTE}, {_UPSERTED_STAGED_CTE}
SELECT * FROM ({sql.final_table_query("prices", sql.stored_forecasts("DRIFT"))}) WHERE {sql.IS_WATCHED}
"""

STREAM_LATEST_BAR = """
WITH closes AS (
    SELECT symbol, trade_date, arg_max(close, load_id) AS close, max(load_id) AS load_id
    FROM staged_bars WHERE isfinite(close) GROUP BY ALL)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
       CASE WHEN previous_close > 0 THEN close / previous_close - 1 END AS day_return
FROM closes QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

STREAM_LOAD_MONITOR = """
SELECT date_trunc('hour', load_ts) AS hour_start, count(*) AS bar_count,
       count(DISTINCT load_id) AS load_count, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (load_ts::DATE - trade_date > 7) AS old_bars, max(trade_date) AS newest_date
FROM (SELECT DISTINCT * FROM staged_bars) GROUP BY ALL
"""

STREAM_FORECAST_SCORING = f"""
WITH {sql.NORMALIZED_OUTPUT_CTE}, {sql.LATEST_STAGED_CTE}
SELECT model_name, ts, count(*) AS pair_count, avg(abs(forecast - close)) AS mae,
       avg(abs(forecast - close) / close) AS mape
FROM shaped JOIN latest ON shaped.symbol = latest.symbol AND ts = trade_date
WHERE isfinite(forecast) AND isfinite(close) AND close > 0 GROUP BY ALL
"""
