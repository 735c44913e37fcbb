"""Shared DuckDB SQL fragments. Each source table is exposed as a view with the same name."""

PANEL_COLUMNS = "date, brand, region, sales, price_avg, promotion, is_holiday_month, competitor_discount"

HISTORY_CTE = "history AS (SELECT DISTINCT * FROM monthly_demand)"
RECENT_CTE = "recent AS (SELECT DISTINCT * FROM recent_demand)"
NON_NULL_SALES_CTE = (
    "sold AS (SELECT DISTINCT * FROM monthly_demand WHERE sales IS NOT NULL)"
)

FORECASTS_CTE = """
forecasts AS (
    SELECT model, date, brand, region, forecast_id, lower_95, upper_95,
           CASE WHEN predicted < 0 THEN 0 ELSE predicted END AS predicted
    FROM forecast_log
    QUALIFY row_number() OVER (
        PARTITION BY model, date, brand, region ORDER BY forecast_id DESC) = 1)"""

PAIRS_CTE = f"""{HISTORY_CTE}, {FORECASTS_CTE},
pairs AS (
    SELECT * FROM forecasts JOIN history USING (date, brand, region)
    WHERE sales IS NOT NULL AND predicted IS NOT NULL)"""

MAPE = "100 * avg(abs((sales - predicted) / nullif(sales, 0)))"
SCORES = f"""
    avg(abs(sales - predicted)) AS mae,
    sqrt(avg(pow(sales - predicted, 2))) AS rmse,
    {MAPE} AS mape"""
STATUS = """
    CASE WHEN mape < 10 THEN 'KEEP' WHEN mape < 15 THEN 'WATCH'
         WHEN mape >= 15 THEN 'RETRAIN' END"""

LATEST_UPDATES_CTE = """
valid_updates AS (
    SELECT DISTINCT * FROM demand_updates
    WHERE day(date) = 1 AND brand IS NOT NULL AND region IS NOT NULL),
newest_updates AS (
    SELECT *, count(*) OVER (PARTITION BY date, brand, region) AS versions
    FROM valid_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY date, brand, region))"""

# Lag and rolling aggregates, where ``past`` is the sales value from ``age`` months earlier.
LAGS_BY_AGE = """
    max(past) FILTER (age = 1) AS lag_1,
    max(past) FILTER (age = 3) AS lag_3,
    max(past) FILTER (age = 12) AS lag_12,
    avg(past) FILTER (age BETWEEN 1 AND 3) AS rolling_mean_3,
    avg(past) FILTER (age BETWEEN 1 AND 6) AS rolling_mean_6,
    coalesce(stddev_samp(past) FILTER (age BETWEEN 1 AND 3), 0) AS rolling_std_3"""
