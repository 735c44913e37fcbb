"""DuckDB reference queries for the point-in-time jobs."""

from demandloom.plans.ingestion_sql import RESTATED_HISTORY
from demandloom.plans.serving_sql import QUESTIONS_CTE
from demandloom.plans.shared_sql import HISTORY_CTE, LAGS_BY_AGE, LATEST_UPDATES_CTE

POINT_IN_TIME_FEATURES = f"""
WITH {HISTORY_CTE}, {LATEST_UPDATES_CTE}, {QUESTIONS_CTE},
versions AS (
    SELECT date, brand, region, sales FROM history
    UNION ALL BY NAME
    SELECT date, brand, region, sales, update_id, received_at FROM valid_updates),
known AS (
    SELECT lookup_id, v.date AS past_date, sales AS past, date_diff('month', v.date, a.date) AS age
    FROM asked a JOIN versions v USING (brand, region)
    WHERE v.date < a.date AND (update_id IS NULL OR received_at <= asked_at)
    QUALIFY row_number() OVER (
        PARTITION BY lookup_id, v.date ORDER BY update_id DESC NULLS LAST) = 1)
SELECT lookup_id, brand, region, date, count(past) AS observations,
       max(past_date) FILTER (past IS NOT NULL) AS last_known_date, {LAGS_BY_AGE}
FROM asked LEFT JOIN known USING (lookup_id)
WHERE is_good GROUP BY lookup_id, brand, region, date
"""

CORRECTED_LAGS = f"""
WITH corrected AS ({RESTATED_HISTORY}),
earlier AS (
    SELECT c.date, brand, region, c.sales, e.sales AS past,
           date_diff('month', e.date, c.date) AS age
    FROM corrected c JOIN corrected e USING (brand, region)
    WHERE e.date BETWEEN c.date - INTERVAL 12 MONTH AND c.date)
SELECT date, brand, region, sales, {LAGS_BY_AGE}
FROM earlier GROUP BY date, brand, region, sales
"""
