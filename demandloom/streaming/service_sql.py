"""DuckDB SQL for the final state of the service streams."""

from demandloom.plans.serving_sql import VALIDATED_REQUESTS_CTE
from demandloom.plans.shared_sql import HISTORY_CTE

WEEKLY_INPUT_DRIFT = f"""
WITH {HISTORY_CTE}, {VALIDATED_REQUESTS_CTE},
weeks AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, feature,
           count(*) AS cur_count, avg(x) AS cur_mean
    FROM request_rows UNPIVOT (x FOR feature IN (price_avg, lag_1)) GROUP BY ALL),
training AS (
    SELECT 'price_avg' AS feature, avg(price_avg) AS ref_mean, stddev_pop(price_avg) AS ref_std
    FROM history
    UNION ALL
    SELECT 'lag_1', avg(sales), stddev_pop(sales) FROM history)
SELECT week_start, feature, cur_count, cur_mean, ref_mean,
       abs(cur_mean - ref_mean) / (ref_std + 1e-8) AS mean_shift_std, mean_shift_std > 2 AS drifted
FROM weeks JOIN training USING (feature)
"""

HOURLY_HEALTH = """
SELECT endpoint, called_at::DATE AS call_date, hour(called_at)::INT AS call_hour,
       count(*) AS calls, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(latency_ms) AS timed_calls, count(*) FILTER (latency_ms > 500) AS slow_calls,
       100 * server_errors > calls AS error_alert, 20 * slow_calls > timed_calls AS latency_alert
FROM (SELECT DISTINCT * FROM endpoint_log) GROUP BY 1, 2, 3
"""
