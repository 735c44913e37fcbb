"""DuckDB reference queries for the evaluation jobs."""

from demandloom.plans.shared_sql import (
    FORECASTS_CTE,
    HISTORY_CTE,
    MAPE,
    PAIRS_CTE,
    RECENT_CTE,
    SCORES,
    STATUS,
)

RESIDUALS = f"""
WITH {PAIRS_CTE}
SELECT model, date, brand, region, forecast_id, sales, predicted, sales - predicted AS residual,
       100 * abs(residual / nullif(sales, 0)) AS ape
FROM pairs
"""

MODEL_SCORES = f"""
WITH {PAIRS_CTE}
SELECT model, count(*) AS pairs, {SCORES},
       1.05 * greatest(max(sales), max(predicted)) AS axis_limit,
       coalesce(mape = min(mape) OVER (), false) AS is_best
FROM pairs GROUP BY model
"""

SCORES_BY_GRAIN = f"""
WITH {PAIRS_CTE},
points AS (
    SELECT model, 'series' AS grain, sales, predicted FROM pairs
    UNION ALL
    SELECT model, 'region', sum(sales), sum(predicted) FROM pairs GROUP BY model, date, region
    UNION ALL
    SELECT model, 'brand', sum(sales), sum(predicted) FROM pairs GROUP BY model, date, brand
    UNION ALL
    SELECT model, 'market', sum(sales), sum(predicted) FROM pairs GROUP BY model, date)
SELECT model, grain, count(*) AS points, {SCORES},
       coalesce(mape = min(mape) OVER (PARTITION BY grain), false) AS best_in_grain
FROM points GROUP BY model, grain
"""

RESIDUAL_HISTOGRAM = f"""
WITH {PAIRS_CTE},
residuals AS (SELECT model, sales - predicted AS r FROM pairs),
ranges AS (
    SELECT model, count(*) AS total,
           min(r) - if(min(r) = max(r), 0.5, 0) AS lo, max(r) + if(min(r) = max(r), 0.5, 0) AS hi
    FROM residuals GROUP BY model),
binned AS (
    SELECT model, least(floor(40 * (r - lo) / (hi - lo)), 39)::INT AS bin, count(*) AS n
    FROM residuals JOIN ranges USING (model) GROUP BY ALL),
grid AS (SELECT *, (hi - lo) / 40 AS width, unnest(range(40))::INT AS bin FROM ranges)
SELECT model, bin, lo + bin * width AS bin_from, lo + (bin + 1) * width AS bin_to,
       coalesce(n, 0) AS pairs, coalesce(n, 0) / (total * width) AS density
FROM grid LEFT JOIN binned USING (model, bin)
"""

# The sorted values whose quantiles approx_error_quantiles estimates.
SORTED_ERRORS = f"""
WITH {PAIRS_CTE}
SELECT model, date, list_sort(list(abs(100 * (sales - predicted) / sales))) AS errors
FROM pairs WHERE sales <> 0 GROUP BY model, date
"""

MARKET_ERRORS = f"""
WITH {PAIRS_CTE},
sums AS (
    SELECT model, date, sum(sales)::BIGINT AS sales, sum(predicted) AS predicted
    FROM pairs WHERE year(date) = 2024 GROUP BY model, date),
months AS (SELECT *, 100 * abs((sales - predicted) / nullif(sales, 0)) AS ape FROM sums)
SELECT *, avg(abs(sales - predicted)) OVER own AS market_mae, avg(ape) OVER own AS market_mape,
       ape IS NOT NULL AND row_number() OVER (own ORDER BY ape DESC NULLS LAST, date) = 1
           AS is_worst
FROM months WINDOW own AS (PARTITION BY model)
"""

BRAND_TIMELINE = f"""
WITH {PAIRS_CTE}
SELECT brand, date, 'history' AS phase, coalesce(sum(sales), 0)::BIGINT AS sales,
       NULL::DOUBLE AS predicted
FROM history WHERE year(date) < 2024 GROUP BY brand, date
UNION ALL
SELECT brand, date, 'test', sum(sales)::BIGINT, sum(predicted)
FROM pairs WHERE model = 'champion' AND year(date) = 2024 GROUP BY brand, date
"""

LARGEST_ERRORS = f"""
WITH {PAIRS_CTE}
SELECT date,
       (row_number() OVER (own ORDER BY abs(sales - predicted) DESC, brand, region))::INT
           AS error_rank,
       brand, region, sales, predicted, sales - predicted AS residual,
       100 * abs(residual) / nullif(sum(abs(sales - predicted)) OVER own, 0) AS error_share_pct
FROM pairs WHERE model = 'champion'
WINDOW own AS (PARTITION BY date)
QUALIFY error_rank <= 10
"""

INTERVAL_QUALITY = f"""
WITH {HISTORY_CTE}, {FORECASTS_CTE}
SELECT model, brand, count(*) AS intervals, avg(upper_95 - lower_95) / 2 AS mean_half_width,
       count(sales) AS checked, count(*) FILTER (sales BETWEEN lower_95 AND upper_95) AS covered,
       100 * covered / nullif(checked, 0) AS coverage_pct
FROM forecasts LEFT JOIN history USING (date, brand, region)
WHERE lower_95 IS NOT NULL AND upper_95 IS NOT NULL
GROUP BY model, brand
"""

QUARTERLY_HEALTH = f"""
WITH {PAIRS_CTE},
actual AS (
    SELECT '2024Q' || quarter(date) AS quarter_label, 'actual' AS kind, {MAPE} AS mape
    FROM pairs WHERE model = 'champion' AND year(date) = 2024 AND sales <> 0 GROUP BY 1),
scenario AS (
    SELECT unnest(['2025Q1', '2025Q2', '2025Q3', '2025Q4', '2026Q1']), 'scenario',
           mape * unnest([1.08, 1.20, 1.36, 1.55, 1.78])
    FROM (SELECT * FROM actual ORDER BY quarter_label DESC LIMIT 1))
SELECT *, {STATUS} AS status FROM (SELECT * FROM actual UNION ALL SELECT * FROM scenario)
"""

CHAMPION_CHALLENGER = f"""
WITH {RECENT_CTE}, {FORECASTS_CTE}
SELECT brand, count(*) AS holdout_rows,
       100 * avg(abs((sales - live.predicted) / sales)) AS champion_mape,
       100 * avg(abs((sales - rival.predicted) / sales)) AS challenger_mape,
       challenger_mape < champion_mape AS promote
FROM recent
JOIN forecasts live USING (date, brand, region)
JOIN forecasts rival USING (date, brand, region)
WHERE date IN (SELECT DISTINCT date FROM recent_demand ORDER BY date DESC LIMIT 3) AND sales <> 0
  AND live.model = 'champion' AND live.predicted IS NOT NULL
  AND rival.model = 'challenger' AND rival.predicted IS NOT NULL
GROUP BY ROLLUP (brand) HAVING count(*) > 0
"""

SERIES_HEALTH = f"""
WITH {RECENT_CTE}, {FORECASTS_CTE}
SELECT brand, region, count(*) AS pairs, {MAPE} AS mape, {STATUS} AS status,
       CASE status WHEN 'KEEP' THEN 'Monthly' WHEN 'WATCH' THEN 'Weekly'
                   WHEN 'RETRAIN' THEN 'Daily' END AS review_frequency
FROM forecasts JOIN recent USING (date, brand, region)
WHERE model = 'champion' AND sales IS NOT NULL AND predicted IS NOT NULL
GROUP BY brand, region
"""

QUALITY_SHIFT = f"""
WITH {HISTORY_CTE}, {RECENT_CTE}, {FORECASTS_CTE},
actuals AS (SELECT *, 'reference' AS side FROM history UNION ALL SELECT *, 'current' FROM recent),
quality AS (
    SELECT model, side, count(*) AS pairs, avg(sales - predicted) AS mean_error,
           stddev_samp(sales - predicted) AS error_std, {SCORES}
    FROM forecasts JOIN actuals USING (date, brand, region)
    WHERE sales IS NOT NULL AND predicted IS NOT NULL GROUP BY model, side)
SELECT q.*, q.mape - earlier.mape AS mape_change
FROM quality q
LEFT JOIN quality earlier ON q.model = earlier.model
                         AND q.side = 'current' AND earlier.side = 'reference'
"""

_PRICED_CTE = f"""{PAIRS_CTE},
prices AS (SELECT brand, avg(price_avg) AS brand_price FROM history GROUP BY brand),
priced AS (
    SELECT model, brand, is_holiday_month, sales, predicted,
           greatest(0.015 * coalesce(price_avg, brand_price, 0), 0) AS over_cost,
           greatest(coalesce(unit_margin, 40000), 0) AS short_cost
    FROM pairs JOIN prices USING (brand) LEFT JOIN brand_catalog USING (brand))"""

ERROR_COSTS = f"""
WITH {_PRICED_CTE}
SELECT model, brand,
       sum(greatest(predicted - sales, 0)) AS over_units,
       sum(greatest(sales - predicted, 0)) AS short_units,
       sum(greatest(predicted - sales, 0) * over_cost) AS overstock_cost,
       sum(greatest(sales - predicted, 0) * short_cost) AS stockout_cost,
       overstock_cost + stockout_cost AS total_cost
FROM priced GROUP BY model, brand
"""

MIN_COST_MULTIPLIERS = f"""
WITH {_PRICED_CTE},
live AS (SELECT * FROM priced WHERE model = 'champion'),
kinks AS (
    SELECT brand, is_holiday_month, sales / predicted AS k,
           predicted * over_cost AS rising, predicted * short_cost AS falling
    FROM live WHERE predicted > 0
    UNION ALL
    SELECT DISTINCT brand, is_holiday_month, 0, 0, 0 FROM live),
slopes AS (
    SELECT *, sum(rising) OVER (own ORDER BY k) AS up,
           coalesce(sum(falling) OVER (
               own ORDER BY k DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS down
    FROM kinks WINDOW own AS (PARTITION BY brand, is_holiday_month)),
best AS (
    SELECT brand, is_holiday_month, min(k) AS multiplier
    FROM slopes WHERE k >= 0 AND up >= down GROUP BY ALL)
SELECT brand, is_holiday_month, count(*) AS pairs, multiplier,
       sum(greatest(predicted - sales, 0) * over_cost
           + greatest(sales - predicted, 0) * short_cost) AS cost_before,
       sum(greatest(multiplier * predicted - sales, 0) * over_cost
           + greatest(sales - multiplier * predicted, 0) * short_cost) AS cost_after
FROM live JOIN best USING (brand, is_holiday_month) GROUP BY brand, is_holiday_month, multiplier
"""

_SCORE_FIELDS = ",\n".join(
    f"""CASE WHEN json_type(entry, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN (entry ->> '$.{name}')::DOUBLE END AS {name.lower()}"""
    for name in ("MAE", "RMSE", "MAPE")
)

RANKED_RUNS = f"""
WITH documents AS (
    SELECT run_id, json_extract(if(json_valid(content), content, '[]'), '$[*]') AS entries
    FROM metric_files),
listed AS (
    SELECT run_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM documents
    WHERE len(list_filter(entries, lambda item: json_type(item) = 'OBJECT')) = len(entries)),
scores AS (
    SELECT run_id, entry_no,
           CASE WHEN json_type(entry, '$.model') = 'VARCHAR' THEN entry ->> '$.model' END AS model,
           if(model = 'market_arima', 'market', 'series') AS grain, {_SCORE_FIELDS}
    FROM listed)
SELECT *, coalesce(mape = min(mape) OVER (PARTITION BY run_id), false) AS is_best,
       coalesce(mape = min(mape) OVER (PARTITION BY run_id, grain), false) AS best_in_grain,
       {STATUS} AS status
FROM scores
"""

VALUE_ADDED = f"""
WITH {HISTORY_CTE}, {FORECASTS_CTE},
timed AS (SELECT *, year(date) * 12 + month(date) AS t FROM history WHERE sales IS NOT NULL),
simple AS (
    SELECT now.date, now.brand, now.region, now.sales,
           max(past.sales) FILTER (past.t = now.t - 12)::DOUBLE AS last_year,
           regr_intercept(past.sales, past.t - now.t) AS trend_line
    FROM timed now JOIN timed past
      ON now.brand = past.brand AND now.region = past.region AND past.t < now.t
    GROUP BY ALL HAVING count(*) >= 2),
kept AS (
    SELECT brand, sales, predicted AS champion, last_year, trend_line
    FROM simple JOIN forecasts USING (date, brand, region)
    WHERE model = 'champion' AND predicted IS NOT NULL AND last_year IS NOT NULL),
pairs AS (
    SELECT method, brand, sales, greatest(guess, 0) AS predicted
    FROM (UNPIVOT kept ON champion, last_year, trend_line INTO NAME method VALUE guess)),
scores AS (
    SELECT method, brand, count(*) AS pairs, sum(greatest(predicted - sales, 0)) AS over_units,
           sum(greatest(sales - predicted, 0)) AS short_units, {MAPE} AS mape
    FROM pairs GROUP BY GROUPING SETS ((method, brand), (method)))
SELECT *, mape - max(mape) FILTER (method = 'champion') OVER (PARTITION BY brand) AS gain_points
FROM scores
"""
