"""DuckDB SQL equivalents of the plans in :mod:`pricecast.plans.model_runs`."""

from pricecast.plans import common_sql as sql

_VALIDATED_RUNS_CTE = f"""{sql.NORMALIZED_OUTPUT_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, symbol, ts, model_name) AS copies FROM shaped),
runs AS (
    SELECT run_id, count(*) AS row_count, count(DISTINCT symbol) AS series_count,
           count(*) FILTER (symbol IS NULL OR ts IS NULL) AS missing_keys,
           count(*) FILTER (forecast IS NULL OR NOT isfinite(forecast)) AS bad_forecasts,
           count(*) FILTER (horizon NOT BETWEEN 1 AND 99999) AS bad_horizons,
           count(DISTINCT (symbol, ts, model_name))
               FILTER (copies > 1 AND symbol IS NOT NULL AND ts IS NOT NULL) AS repeated_keys,
           missing_keys + bad_forecasts + bad_horizons + repeated_keys = 0 AS accepted
    FROM counted GROUP BY run_id)"""

_LATEST_ACCEPTED_CTE = f"""{_VALIDATED_RUNS_CTE},
winners AS (
    SELECT * FROM shaped WHERE run_id IN (SELECT run_id FROM runs WHERE accepted)
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, model_name ORDER BY run_id DESC) = 1)"""

VALIDATE_MODEL_RUNS = f"WITH {_VALIDATED_RUNS_CTE} SELECT * FROM runs"

MERGE_FORECASTS = f"""
WITH {_LATEST_ACCEPTED_CTE}
SELECT symbol, ts, model_name, predicted_close, trained_at, horizon_d, load_ts
FROM forecasts ANTI JOIN winners USING (symbol, ts, model_name)
UNION ALL SELECT symbol, ts, model_name, forecast, run_ts, horizon, run_ts FROM winners
"""

FORECAST_MERGE_ACTIONS = f"""
WITH {_LATEST_ACCEPTED_CTE}
SELECT symbol, ts, model_name,
       CASE WHEN run_id IS NULL THEN 'untouched' WHEN trained_at IS NULL THEN 'insert'
            ELSE 'update' END AS merge_action,
       predicted_close AS old_close, forecast AS new_close, run_id
FROM forecasts FULL JOIN winners USING (symbol, ts, model_name)
"""

FORECAST_REVISIONS = f"""
WITH {sql.NORMALIZED_OUTPUT_CTE},
per_run AS (
    SELECT symbol, ts, model_name, run_id, max(forecast) AS predicted,
           abs(predicted - lag(predicted) OVER (
               PARTITION BY symbol, ts, model_name ORDER BY run_id)) AS step
    FROM shaped WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(forecast)
    GROUP BY symbol, ts, model_name, run_id)
SELECT symbol, ts, model_name, count(*) AS run_count, arg_min(predicted, run_id) AS first_forecast,
       arg_max(predicted, run_id) AS last_forecast, max(step) AS largest_step
FROM per_run GROUP BY ALL HAVING count(*) >= 2
"""
