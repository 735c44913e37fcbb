"""DuckDB SQL for the final state of the demand streams."""

from demandloom.plans.ingestion_sql import RESTATED_HISTORY
from demandloom.plans.shared_sql import (
    FORECASTS_CTE,
    MAPE,
    LATEST_UPDATES_CTE,
    PANEL_COLUMNS,
    STATUS,
)

LATEST_RECORDS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT {PANEL_COLUMNS}, update_id, versions FROM newest_updates
"""

BRAND_TOTALS = f"""
SELECT date, brand, coalesce(sum(sales), 0)::BIGINT AS sales, count(*) AS regions,
       count(update_id) AS updated_regions
FROM ({RESTATED_HISTORY}) GROUP BY date, brand
"""

WEEKLY_RUNS = f"""
WITH {FORECASTS_CTE},
nearby_runs AS (
    SELECT received_at, sales, predicted,
           date_trunc('week', received_at) + INTERVAL 8 HOUR + to_days(7 * unnest(range(7))::INT)
               AS run_at
    FROM (SELECT DISTINCT * FROM demand_updates) JOIN forecasts USING (date, brand, region)
    WHERE model = 'champion' AND sales IS NOT NULL AND predicted IS NOT NULL)
SELECT run_at::DATE AS run_date, count(*) AS pairs, {MAPE} AS mape, {STATUS} AS mape_action
FROM nearby_runs WHERE received_at >= run_at - INTERVAL 30 DAY AND received_at < run_at
GROUP BY run_at
"""

FORECAST_ACTUAL_PAIRS = f"""
WITH {FORECASTS_CTE}, {LATEST_UPDATES_CTE}
SELECT model, date, brand, region,
       CASE WHEN forecast_id IS NULL THEN 'awaiting_forecast'
            WHEN update_id IS NULL THEN 'awaiting_actual' ELSE 'paired' END AS state,
       forecast_id, update_id, sales, predicted, sales - predicted AS residual,
       100 * abs(residual / nullif(sales, 0)) AS ape
FROM forecasts FULL JOIN newest_updates USING (date, brand, region)
"""
