"""DuckDB reference queries for :mod:`pricecast.plans.evaluation`."""

from pricecast.plans import common_sql as sql

_FORECAST_ACTUAL_PAIRS_CTE = """closes AS (
    SELECT symbol, trade_date AS ts, close FROM stock_prices WHERE isfinite(close) AND close > 0),
pairs AS (
    SELECT *, predicted_close - close AS miss FROM forecasts JOIN closes USING (symbol, ts)
    WHERE isfinite(predicted_close))"""

FORECAST_ACCURACY = f"""
WITH {_FORECAST_ACTUAL_PAIRS_CTE}
SELECT symbol, model_name, count(*) AS forecast_count, count(miss) AS pair_count,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias,
       avg(abs(miss) / close) AS mape
FROM forecasts LEFT JOIN pairs USING (symbol, ts, model_name) GROUP BY symbol, model_name
"""

FORECAST_SKILL_BY_LEAD = f"""
WITH {_FORECAST_ACTUAL_PAIRS_CTE}
SELECT model_name, (p.ts - known.ts)::INTEGER AS lead_days, count(*) AS pair_count,
       avg(abs(miss) / p.close) AS model_mape,
       avg(abs(known.close - p.close) / p.close) AS baseline_mape,
       count(*) FILTER (least(predicted_close, p.close) > known.close
                        OR greatest(predicted_close, p.close) < known.close) AS direction_hits
FROM pairs p ASOF JOIN closes known ON p.symbol = known.symbol AND p.trained_at::DATE > known.ts
WHERE p.ts > known.ts GROUP BY ALL
"""

SORTED_RELATIVE_ERRORS = f"""
WITH {_FORECAST_ACTUAL_PAIRS_CTE} SELECT model_name, list_sort(list(abs(miss) / close)) FROM pairs GROUP BY model_name
"""

BACKTEST_ROLLING_ORIGIN = """
WITH origins AS (SELECT make_date(2025, m, 1) AS origin_date FROM range(4, 10) months(m)),
points AS (
    SELECT symbol, origin_date, trade_date - origin_date AS x, close AS y
    FROM stock_prices, origins WHERE isfinite(close)),
fits AS (
    SELECT symbol, origin_date, count(*) AS train_count, max(x) AS x1, arg_max(y, x) AS y1,
           (y1 - arg_min(y, x)) / (x1 - min(x)) AS drift,
           regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points WHERE x BETWEEN -365 AND -1 GROUP BY symbol, origin_date HAVING count(*) >= 2),
scores AS (
    SELECT symbol, origin_date, model_name, train_count, count(*) AS test_count,
           avg(abs(y - CASE model_name WHEN 'NAIVE' THEN y1 WHEN 'DRIFT' THEN y1 + (x - x1) * drift
                       ELSE a + b * x END)) AS mae
    FROM fits JOIN points USING (symbol, origin_date),
         unnest(['NAIVE', 'DRIFT', 'TREND']) methods(model_name)
    WHERE x BETWEEN 0 AND 13 GROUP BY ALL)
SELECT * REPLACE (CASE WHEN mae < 1e-9 THEN 0 ELSE mae END AS mae) FROM scores
"""

_PRICES_BEFORE_HOLDOUT = (
    "(SELECT * FROM stock_prices WHERE trade_date < DATE '2025-09-17')"
)

BACKTEST_INTERVAL_COVERAGE = f"""
WITH bounds AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts)::INTEGER AS step_no
    FROM ({sql.drift_intervals_query(_PRICES_BEFORE_HOLDOUT)}) WHERE lower_bound IS NOT NULL)
SELECT step_no, count(*) AS pair_count, count(*) FILTER (close < lower_bound - 1e-9) AS below,
       count(*) FILTER (close > upper_bound + 1e-9) AS above,
       (pair_count - below - above) / pair_count AS coverage
FROM bounds b JOIN stock_prices p ON p.symbol = b.symbol AND trade_date = ts
WHERE ts >= DATE '2025-09-17' AND isfinite(close) GROUP BY step_no
"""

POOLED_RETURN_EXAMPLES = f"""
WITH ratios AS (
    SELECT symbol, trade_date,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS ratio
    FROM stock_prices WHERE isfinite(close) AND close > 0 AND trade_date >= {sql.WINDOW_START}),
moves AS (SELECT *, least(0.2, greatest(-0.2, ln(ratio))) AS y FROM ratios WHERE ratio IS NOT NULL)
SELECT y, lag(y, 1) OVER history AS a, lag(y, 2) OVER history AS b, lag(y, 3) OVER history AS c
FROM moves WINDOW history AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY c IS NOT NULL
"""

# Solve for the three lag coefficients by applying Cramer's rule to the covariance matrix.
POOLED_RETURN_MODEL = f"""
WITH moments AS (
    SELECT count(*) AS example_count, avg(y) AS my, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc,
           var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(y, a) AS ya, covar_pop(y, b) AS yb, covar_pop(y, c) AS yc
    FROM ({POOLED_RETURN_EXAMPLES})),
solved AS (
    SELECT example_count,
           bb * cc - bc * bc AS k11, ac * bc - ab * cc AS k12, ab * bc - ac * bb AS k13,
           aa * cc - ac * ac AS k22, ab * ac - aa * bc AS k23, aa * bb - ab * ab AS k33,
           nullif(aa * k11 + ab * k12 + ac * k13, 0) AS determinant,
           (k11 * ya + k12 * yb + k13 * yc) / determinant AS lag_1,
           (k12 * ya + k22 * yb + k23 * yc) / determinant AS lag_2,
           (k13 * ya + k23 * yb + k33 * yc) / determinant AS lag_3,
           my - lag_1 * ma - lag_2 * mb - lag_3 * mc AS intercept
    FROM moments)
SELECT term, coefficient, example_count
FROM solved UNPIVOT INCLUDE NULLS (coefficient FOR term IN (intercept, lag_1, lag_2, lag_3))
"""

HOLDOUT_BASELINES = f"""
WITH {_FORECAST_ACTUAL_PAIRS_CTE},
trained AS (
    SELECT symbol, arg_max(close, ts) AS baseline_close FROM closes
    WHERE ts BETWEEN DATE '2024-09-17' AND DATE '2025-09-16' GROUP BY symbol HAVING count(*) >= 2)
SELECT symbol, ts, close AS actual_close, baseline_close FROM closes JOIN trained USING (symbol)
WHERE ts BETWEEN DATE '2025-09-17' AND DATE '2025-09-30'
"""
