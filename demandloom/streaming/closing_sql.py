"""DuckDB SQL for the final month-close verdicts."""

from demandloom.plans.shared_sql import FORECASTS_CTE, MAPE, LATEST_UPDATES_CTE, STATUS

MONTH_REVISIONS = f"""
WITH {FORECASTS_CTE}, {LATEST_UPDATES_CTE},
due AS (
    SELECT *, greatest(received_at, date + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS ready_at,
           date_trunc('week', ready_at) + INTERVAL 8 HOUR AS run_that_week,
           run_that_week::DATE + if(run_that_week > ready_at, 0, 7) AS due_on
    FROM valid_updates),
runs AS (
    SELECT date, due_on AS run_date, count(*) AS updates,
           (row_number() OVER (PARTITION BY date ORDER BY due_on) - 1)::INT AS revision
    FROM due GROUP BY date, due_on),
figures AS (
    SELECT runs.*, brand, region, sales FROM runs JOIN due USING (date)
    WHERE due_on <= run_date
    QUALIFY update_id = max(update_id) OVER (PARTITION BY date, run_date, brand, region))
SELECT date, run_date, revision, updates, count(sales - predicted) AS pairs, {MAPE} AS mape,
       {STATUS} AS mape_action
FROM figures
LEFT JOIN (FROM forecasts WHERE model = 'champion') USING (date, brand, region)
GROUP BY date, run_date, revision, updates
"""
