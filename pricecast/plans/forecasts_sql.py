"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.forecasts`."""

from pricecast.plans import common_sql as sql
from pricecast.plans.evaluation_sql import FORECAST_ACCURACY
from pricecast.plans.price_history_sql import ADJUSTMENT_EVENTS

REFRESH_TARGET_FORECASTS = f"""
WITH {sql.MEMBERS_CTE}, {sql.series(target="adj_close")},
fresh AS (
    SELECT symbol, d1 + h AS ts, 'DRIFT_ADJ_CLOSE' AS model_name, y1 + h * drift AS predicted_close,
           {sql.SNAPSHOT_RUN_TS} AS trained_at, 14 AS horizon_d, {sql.SNAPSHOT_RUN_TS} AS load_ts
    FROM series, {sql.horizon_steps()} WHERE {sql.IS_WATCHED})
SELECT * FROM fresh
UNION ALL BY NAME SELECT * FROM forecasts ANTI JOIN fresh USING (symbol, ts, model_name)
"""

TRAINING_PANEL = f"""
WITH {sql.MEMBERS_CTE}, {sql.series()}
SELECT symbol AS series, d::TIMESTAMP AS ts, y AS close FROM points WHERE {sql.IS_WATCHED}
"""

SERIES_STATUS = f"""
WITH {sql.MEMBERS_CTE}, {sql.series()}
SELECT symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM stock_prices) THEN 'unknown_symbol'
            WHEN count(y) = 0 THEN 'no_data' WHEN count(y) = 1 THEN 'too_short'
            WHEN bool_or(isinf(y)) THEN 'not_finite' ELSE 'ok' END AS status,
       count(y) AS observations, min(d) AS first_date, max(d) AS last_date
FROM (SELECT DISTINCT symbol FROM members) LEFT JOIN points USING (symbol) GROUP BY symbol
"""

MODEL_FIT_AND_SAVE = f"""
WITH {sql.series()}
SELECT symbol, 'DRIFT' AS model_name, n AS observations, d0 AS first_date, d1 AS last_date,
       y1 AS last_close, drift AS slope
FROM series
"""

FORECAST_DRIFT = f"""
WITH {sql.series()}
SELECT symbol, d1 + h AS ts, y1 + h * drift AS predicted_close, 'DRIFT' AS model_name,
       30 AS horizon_d
FROM series, {sql.horizon_steps(30)}
"""

FORECAST_NAIVE = f"""
WITH {sql.series()}
SELECT symbol, d1 + h AS ts, y1 AS predicted_close, 'NAIVE' AS model_name FROM series, {sql.horizon_steps()}
"""

FORECAST_TREND = f"""
WITH {sql.series()},
lines AS (
    SELECT symbol, d1, x1, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points JOIN series USING (symbol) GROUP BY ALL)
SELECT symbol, d1 + h AS ts, a + b * (x1 + h) AS predicted_close, 'TREND' AS model_name
FROM lines, {sql.horizon_steps()}
"""

FORECAST_WEEKLY = f"""
WITH {sql.series()},
centred AS (
    SELECT *, avg(x) OVER alike AS mean_x, avg(y) OVER alike AS mean_y
    FROM points JOIN series USING (symbol) WINDOW alike AS (PARTITION BY symbol, isodow(d))),
slopes AS (
    SELECT symbol, least((count(*) / count(DISTINCT isodow(d)) - 1) / 2, 1) AS share,
           if(share > 0, regr_slope(y - mean_y, x - mean_x), 0) AS b
    FROM centred GROUP BY symbol),
levels AS (
    SELECT symbol, isodow(d) AS day, any_value(mean_y + b * (x1 - mean_x)) AS level
    FROM centred JOIN slopes USING (symbol) GROUP BY ALL),
ahead AS (
    SELECT * FROM series JOIN slopes USING (symbol) JOIN ({FORECAST_TREND}) USING (symbol))
SELECT a.symbol, ts,
       share * (coalesce(own.level, latest.level) + b * (ts - d1)) + (1 - share) * predicted_close
           AS predicted_close,
       'WEEKLY' AS model_name
FROM ahead a JOIN levels latest ON latest.symbol = a.symbol AND latest.day = isodow(d1)
LEFT JOIN levels own ON own.symbol = a.symbol AND own.day = isodow(ts)
"""

FORECAST_SPLIT_ADJUSTED = f"""
WITH splits AS (
    SELECT * FROM ({ADJUSTMENT_EVENTS})
    WHERE event_kind = 'split' AND previous_date >= {sql.WINDOW_START}),
adjusted AS (
    SELECT p.symbol, p.trade_date, close / coalesce(product(factor_change), 1) AS close
    FROM stock_prices p LEFT JOIN splits s ON s.symbol = p.symbol AND s.trade_date > p.trade_date
    GROUP BY p.symbol, p.trade_date, close),
{sql.series("adjusted")}
SELECT symbol, d1 + h AS ts, y1 + h * drift AS predicted_close FROM series, {sql.horizon_steps()}
"""

FORECAST_CONSENSUS = f"""
WITH weights AS (
    SELECT symbol, model_name, nullif(avg(rmse ** 2) OVER (PARTITION BY symbol), 0) AS usual,
           1 / greatest(coalesce(rmse ** 2 / usual, 1), 1e-12) AS weight
    FROM ({FORECAST_ACCURACY}))
SELECT symbol, ts, weighted_avg(predicted_close, weight) AS predicted_close,
       count(*) AS model_count, min(predicted_close) AS lowest, max(predicted_close) AS highest
FROM forecasts f JOIN weights USING (symbol, model_name)
WHERE isfinite(predicted_close) AND NOT EXISTS (
    SELECT * FROM stock_prices p
    WHERE p.symbol = f.symbol AND trade_date >= ts AND isfinite(close) AND close > 0)
GROUP BY symbol, ts
"""


def _holt_smoothing_cte(alphas: list[float], betas: list[float]) -> str:
    return f"""{sql.series()},
numbered AS MATERIALIZED (
    SELECT symbol, y, row_number() OVER history AS i, x - lag(x) OVER history AS gap,
           (lead(y) OVER history - y) / (lead(x) OVER history - x) AS ahead
    FROM points SEMI JOIN series USING (symbol) WINDOW history AS (PARTITION BY symbol ORDER BY x)),
states (symbol, alpha, beta, i, level, slope, loss) AS (
    SELECT symbol, alpha, beta, i, y, ahead, 0::DOUBLE
    FROM numbered, unnest({alphas}::DOUBLE[]) a(alpha), unnest({betas}::DOUBLE[]) b(beta)
    WHERE i = 1
    UNION ALL
    SELECT s.symbol, alpha, beta, p.i, alpha * y + (1 - alpha) * (level + gap * slope) AS updated,
           beta * (updated - level) / gap + (1 - beta) * slope,
           loss + pow(y - (level + gap * slope), 2)
    FROM states s JOIN numbered p ON p.symbol = s.symbol AND p.i = s.i + 1),
smoothed AS (SELECT * FROM states JOIN series USING (symbol) WHERE i = n)"""


FORECAST_HOLT = f"""
WITH RECURSIVE {_holt_smoothing_cte([0.5], [0.1])}
SELECT symbol, d1 + h AS ts, level + h * slope AS predicted_close, 'HOLT' AS model_name
FROM smoothed, {sql.horizon_steps()}
"""

TUNE_HOLT = f"""
WITH RECURSIVE {_holt_smoothing_cte([0.1, 0.3, 0.5, 0.7, 0.9], [0.01, 0.1, 0.3])}
SELECT symbol, alpha, beta, level + slope AS next_close
FROM (SELECT *, min(loss) OVER (PARTITION BY symbol) AS least_loss FROM smoothed)
WHERE loss <= least_loss + 1e-9 * (1 + least_loss)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY alpha, beta) = 1
"""

FORECAST_ROBUST_TREND = f"""
WITH RECURSIVE {sql.series()},
kept AS (
    SELECT 0 AS passes, symbol, x, y FROM points SEMI JOIN series USING (symbol)
    UNION ALL
    SELECT passes + 1, symbol, x, y
    FROM (SELECT *, y - (regr_intercept(y, x) OVER own + regr_slope(y, x) OVER own * x) AS miss
          FROM kept WHERE passes < 10 WINDOW own AS (PARTITION BY symbol))
    QUALIFY abs(miss) <= greatest(1e-6, 3 * sqrt(avg(miss * miss) OVER (PARTITION BY symbol)))),
lines AS (
    SELECT symbol, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(*) AS remaining
    FROM kept WHERE passes = 10 GROUP BY symbol)
SELECT symbol, d1 + h AS ts, a + b * (x1 + h) AS predicted_close, n - remaining AS removed_count
FROM lines JOIN series USING (symbol), {sql.horizon_steps()}
"""

SELECT_BEST_METHOD = f"""
WITH {sql.series()},
usable AS (SELECT *, d < DATE '2025-09-17' AS is_early FROM points SEMI JOIN series USING (symbol)),
fits AS (
    SELECT symbol, is_trial, max(x) AS x1, arg_max(y, x) AS y1,
           (y1 - arg_min(y, x)) / (x1 - min(x)) AS drift,
           regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM usable, (VALUES (true), (false)) scopes(is_trial)
    WHERE is_early OR NOT is_trial GROUP BY symbol, is_trial HAVING count(*) >= 2),
lines (symbol, is_trial, x1, place, model_name, level, slope) AS (
    SELECT symbol, is_trial, x1, 1, 'NAIVE', y1, 0 FROM fits
    UNION ALL SELECT symbol, is_trial, x1, 2, 'DRIFT', y1, drift FROM fits
    UNION ALL SELECT symbol, is_trial, x1, 3, 'TREND', a + b * x1, b FROM fits),
near_best AS (
    SELECT symbol, place, avg(abs(level + slope * (x - x1) - y)) AS mae
    FROM lines JOIN usable USING (symbol) WHERE is_trial AND NOT is_early GROUP BY symbol, place
    QUALIFY mae <= min(mae) OVER (PARTITION BY symbol) + 1e-9),
chosen AS (SELECT symbol, min(place) AS winner FROM near_best GROUP BY symbol)
SELECT symbol, d1 + h AS ts, level + h * slope AS predicted_close, model_name
FROM lines JOIN series USING (symbol) LEFT JOIN chosen USING (symbol), {sql.horizon_steps()}
WHERE NOT is_trial AND place = coalesce(winner, 2)
"""

FORECAST_INTERVALS = sql.drift_intervals_query("stock_prices")

_WEEKDAY_BARS = "(SELECT * FROM stock_prices WHERE isodow(trade_date) <= 5)"

FORECAST_TRADING_DAYS = f"""
WITH {sql.series(_WEEKDAY_BARS, target="adj_close")},
spans AS (
    SELECT *, len([k FOR k IN generate_series(1, d1 - d0) IF isodow(d0 + k::INTEGER) <= 5]) AS w
    FROM series)
SELECT symbol, d1 + h AS ts, row_number() OVER (PARTITION BY symbol ORDER BY h)::INTEGER AS step_no,
       y1 + step_no * ((y1 - y0) / w) AS predicted_adj_close
FROM spans, {sql.horizon_steps(21)} WHERE isodow(d1 + h) <= 5 QUALIFY step_no <= 14
"""


def _parse_day_count(column: str, default: int) -> str:
    return f"""CASE WHEN {column} IS NULL THEN {default}
        WHEN regexp_full_match({column}, ' *[0-9]{{1,5}} *')
        THEN nullif(try_cast(trim({column}) AS INTEGER), 0) END"""


_WATCHLIST_SERIES_CTE = f"""{sql.MEMBERS_CTE},
lists AS (
    SELECT list_id, {_parse_day_count("lookback_days", 365)} AS lookback,
           {_parse_day_count("forecast_horizon_days", 14)} AS horizon,
           try(model_options ->> 'method') IS NOT DISTINCT FROM 'naive' AS is_naive,
           try(model_options ->> 'on_error') IS NOT DISTINCT FROM 'abort' AS aborts
    FROM forecast_settings),
series AS (
    SELECT list_id, symbol, count(*) AS n, min(trade_date) AS d0, max(trade_date) AS d1,
           arg_min(close, trade_date) AS y0, arg_max(close, trade_date) AS y1,
           n = 1 OR bool_or(isinf(close)) AS is_bad
    FROM lists JOIN members USING (list_id) JOIN stock_prices USING (symbol)
    WHERE horizon IS NOT NULL AND NOT isnan(close)
      AND trade_date >= ({sql.SNAPSHOT_RUN_TS})::DATE - lookback
    GROUP BY list_id, symbol)"""

FORECAST_BY_SETTINGS = f"""
WITH {_WATCHLIST_SERIES_CTE},
running AS (
    SELECT * FROM series JOIN lists USING (list_id)
    QUALIFY NOT is_bad AND NOT (aborts AND bool_or(is_bad) OVER (PARTITION BY list_id)))
SELECT list_id, symbol, d1 + h AS ts,
       CASE WHEN is_naive THEN y1 ELSE y1 + h * ((y1 - y0) / (d1 - d0)) END AS predicted_close,
       CASE WHEN is_naive THEN 'NAIVE' ELSE 'DRIFT' END AS model_name
FROM (SELECT *, unnest(generate_series(1, horizon))::INTEGER AS h FROM running)
"""

FORECAST_RUN_STATUS = f"""
WITH {_WATCHLIST_SERIES_CTE},
counted AS (
    SELECT list_id, lookback, horizon, aborts, coalesce(sum(n), 0)::BIGINT AS training_rows,
           count(*) FILTER (NOT is_bad) AS good_series, count(*) FILTER (is_bad) AS bad_series
    FROM lists LEFT JOIN series USING (list_id) GROUP BY ALL)
SELECT list_id,
       CASE WHEN lookback IS NULL OR horizon IS NULL THEN 'bad_settings'
            WHEN training_rows = 0 THEN 'no_training_data'
            WHEN aborts AND bad_series > 0 THEN 'aborted'
            WHEN good_series = 0 THEN 'no_forecast' ELSE 'ok' END AS status,
       training_rows, good_series, bad_series,
       CASE WHEN status = 'ok' THEN good_series * horizon ELSE 0 END AS forecast_rows
FROM counted
"""

FORECAST_DAILY_REPLAY = f"""
WITH {sql.MEMBERS_CTE},
runs AS (SELECT {sql.SNAPSHOT_RUN_TS} - INTERVAL (back) DAY AS run_ts FROM range(31) days(back)),
series AS (
    SELECT symbol, run_ts, min(trade_date) AS d0, max(trade_date) AS d1,
           arg_min(close, trade_date) AS y0, arg_max(close, trade_date) AS y1
    FROM stock_prices JOIN runs ON trade_date BETWEEN run_ts::DATE - 365 AND run_ts::DATE - 1
    WHERE {sql.IS_WATCHED} AND NOT isnan(close)
    GROUP BY symbol, run_ts HAVING count(*) >= 2 AND bool_and(isfinite(close)))
SELECT symbol, d1 + h AS ts, 'DRIFT' AS model_name,
       y1 + h * ((y1 - y0) / (d1 - d0)) AS predicted_close,
       run_ts AS trained_at, 14 AS horizon_d, run_ts AS load_ts
FROM series, {sql.horizon_steps()}
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY run_ts DESC) = 1
"""

FORECAST_ANY_PANEL = f"""
WITH points AS (
    SELECT l_suppkey AS series, l_shipdate::DATE AS d, sum(l_quantity) AS y FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL),
lines AS (
    SELECT series, d1, regr_intercept(y, d - d1) AS a, regr_slope(y, d - d1) AS b
    FROM (SELECT *, max(d) OVER (PARTITION BY series) AS d1 FROM points)
    GROUP BY ALL HAVING count(*) >= 2)
SELECT series, d1 + h AS ts, a + b * h AS forecast FROM lines, {sql.horizon_steps()}
"""
