"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.price_history`."""

from pricecast.plans import common_sql as sql

BAR_SANITY_AUDIT = f"""
WITH verdicts AS (
    SELECT symbol, trade_date, close IS NULL AS missing_close,
           isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) OR isinf(adj_close)
               AS not_finite,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0 AS not_positive,
           high < low AS high_below_low, open > high OR open < low AS open_outside_range,
           close > high OR close < low AS close_outside_range, volume < 0 AS negative_volume
    FROM (SELECT symbol, trade_date, {sql.MEASURES_WITHOUT_NAN} FROM stock_prices))
SELECT symbol, trade_date, rule_name
FROM verdicts UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (symbol, trade_date))))
WHERE is_broken
"""


def _market_calendar_cte(prices_table: str) -> str:
    return f"""traded AS (
    SELECT symbol, trade_date FROM {prices_table} WHERE isfinite(close) AND isodow(trade_date) <= 5),
spans AS (SELECT min(trade_date) AS d0, max(trade_date) AS d1 FROM traded GROUP BY symbol),
calendar AS (
    SELECT *, 2 * traded > live AS is_market_day
    FROM (SELECT trade_date, count(*) AS traded,
                 (SELECT count(*) FROM spans WHERE trade_date BETWEEN d0 AND d1) AS live
          FROM traded GROUP BY trade_date))"""


def _trading_gaps_cte(prices_table: str) -> str:
    return f"""{_market_calendar_cte(prices_table)},
market AS (SELECT trade_date AS day FROM calendar WHERE is_market_day),
pairs AS (
    SELECT *, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM traded),
gaps AS (
    SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
    FROM pairs JOIN market ON day > previous AND day < trade_date
    GROUP BY symbol, trade_date)"""


MARKET_CALENDAR = f"WITH {_market_calendar_cte('stock_prices')} SELECT * FROM calendar"

TRADING_GAPS = f"WITH {_trading_gaps_cte('stock_prices')} SELECT * FROM gaps"

INCREMENTAL_FETCH_PLAN = f"""
WITH {sql.MEMBERS_CTE},
recent AS (
    SELECT * FROM stock_prices WHERE isfinite(close)
    AND trade_date >= {sql.WINDOW_START} AND trade_date < ({sql.SNAPSHOT_RUN_TS})::DATE),
tails AS (
    SELECT symbol, greatest(max(trade_date) - 6, {sql.WINDOW_START}) AS start_date,
           ({sql.SNAPSHOT_RUN_TS})::DATE AS end_date,
           CASE WHEN count(trade_date) = 0 THEN 'no_bars' ELSE 'latest' END AS reason
    FROM members LEFT JOIN recent USING (symbol) GROUP BY symbol),
days AS (
    SELECT symbol, unnest(range({sql.WINDOW_START}, start_date, INTERVAL 1 DAY))::DATE AS trade_date
    FROM tails),
missing AS (
    SELECT *, trade_date - (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS run
    FROM days ANTI JOIN recent USING (symbol, trade_date))
SELECT * FROM tails
UNION ALL
SELECT symbol, min(trade_date), max(trade_date) + 1,
       if(min(trade_date) = {sql.WINDOW_START}, 'head', 'gap')
FROM missing GROUP BY symbol, run HAVING bool_or(isodow(trade_date) <= 5)
"""

FILL_CALENDAR = """
WITH closes AS (SELECT symbol, trade_date, close FROM stock_prices WHERE isfinite(close)),
days AS (
    SELECT symbol,
           unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS ts
    FROM closes GROUP BY symbol)
SELECT days.symbol, ts, close, (ts - trade_date)::INTEGER AS days_stale
FROM days ASOF JOIN closes ON days.symbol = closes.symbol AND ts >= trade_date
"""

ADJUSTMENT_EVENTS = """
SELECT symbol, trade_date, lag(trade_date) OVER history AS previous_date,
       (adj_close / close) / lag(adj_close / close) OVER history AS factor_change,
       CASE WHEN factor_change > 1.2 OR factor_change < 0.8 THEN 'split'
            WHEN factor_change > 1 THEN 'dividend' ELSE 'restatement' END AS event_kind
FROM stock_prices WHERE isfinite(close) AND isfinite(adj_close) AND close > 0 AND adj_close > 0
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY factor_change > 1.002 OR factor_change < 0.998
"""

MONTHLY_BARS = """
WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bar_count,
           arg_min(open, trade_date) FILTER (isfinite(open)) AS open,
           max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
           arg_max(close, trade_date) AS close, try_cast(sum(volume) AS BIGINT) AS volume
    FROM stock_prices WHERE isfinite(close) GROUP BY ALL)
SELECT this.*, CASE WHEN before.close > 0 THEN this.close / before.close - 1 END AS month_return
FROM months this LEFT JOIN months before
  ON before.symbol = this.symbol AND before.month_start + INTERVAL 1 MONTH = this.month_start
"""

ROLLING_PRICE_STATS = """
WITH moves AS (
    SELECT symbol, trade_date, close,
           close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS day_return
    FROM stock_prices WHERE isfinite(close) AND close > 0)
SELECT symbol, trade_date, day_return,
       CASE WHEN count(close) OVER recent = 20 THEN avg(close) OVER recent END AS mean_20,
       CASE WHEN count(day_return) OVER recent = 20 THEN stddev_samp(day_return) OVER recent END
           AS volatility_20,
       close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS drawdown
FROM moves WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
"""
