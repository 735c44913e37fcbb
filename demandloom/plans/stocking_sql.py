"""DuckDB SQL for the cost-aware forecast training data and the stock orders."""

from demandloom.plans.evaluation_sql import MIN_COST_MULTIPLIERS
from demandloom.plans.preparation_sql import FEATURE_TABLE
from demandloom.plans.shared_sql import (
    FORECASTS_CTE,
    HISTORY_CTE,
    PAIRS_CTE,
    RECENT_CTE,
)

PRICED_FEATURE_ROWS = f"""
WITH {PAIRS_CTE},
prices AS (SELECT brand, avg(price_avg) AS brand_price FROM history GROUP BY brand),
live AS (
    SELECT date, brand, region, predicted AS champion, predicted * multiplier AS uplifted
    FROM pairs JOIN ({MIN_COST_MULTIPLIERS}) USING (brand, is_holiday_month)
    WHERE model = 'champion')
SELECT features.*, champion, uplifted,
       greatest(0.015 * coalesce(price_avg, brand_price, 0), 0) AS over_cost,
       greatest(coalesce(unit_margin, 40000), 0) AS short_cost
FROM ({FEATURE_TABLE}) features
JOIN prices USING (brand)
LEFT JOIN brand_catalog USING (brand)
LEFT JOIN live USING (date, brand, region)
"""

STOCK_ORDERS = f"""
WITH {HISTORY_CTE}, {RECENT_CTE}, {FORECASTS_CTE},
actuals AS (
    SELECT * FROM history
    UNION ALL BY NAME SELECT * FROM recent ANTI JOIN history USING (date, brand, region)),
prices AS (
    SELECT brand, avg(price_avg) AS brand_price FROM history
    WHERE date < (SELECT min(date) FROM forecast_log) GROUP BY brand),
outcomes AS (
    SELECT date, brand, region, predicted, sales,
           greatest(0.015 * coalesce(price_avg, brand_price, 0), 0) AS over_cost,
           greatest(coalesce(unit_margin, 40000), 0) AS short_cost
    FROM forecasts
    LEFT JOIN actuals USING (date, brand, region)
    LEFT JOIN prices USING (brand)
    LEFT JOIN brand_catalog USING (brand)
    WHERE model = 'champion' AND predicted IS NOT NULL),
evidence AS (
    SELECT * REPLACE ((date + to_months(ahead::int))::date AS date),
           greatest(sales / predicted, 0) AS factor
    FROM outcomes, range(1, 7) AS months(ahead)
    WHERE sales IS NOT NULL AND predicted > 0),
slopes AS (
    SELECT brand, date, factor,
           sum(predicted * short_cost) OVER (PARTITION BY brand, date) AS descent,
           sum(predicted * (short_cost + over_cost))
               OVER (PARTITION BY brand, date ORDER BY factor) AS rise
    FROM evidence),
learned AS (
    SELECT brand, date, count(*) AS pairs,
           min(if(descent > 0, factor, 0)) FILTER (rise >= descent * (1 - 1e-11)) AS cheapest
    FROM slopes GROUP BY brand, date)
SELECT date, brand, region, predicted, coalesce(pairs, 0) AS evidence_pairs,
       if(pairs >= 20, cheapest, 1) AS multiplier,
       ceil(predicted * multiplier)::bigint AS order_units, sales,
       greatest((predicted - sales) * over_cost, (sales - predicted) * short_cost) AS forecast_cost,
       greatest((order_units::double - sales) * over_cost,
                (sales - order_units::double) * short_cost) AS order_cost
FROM outcomes LEFT JOIN learned USING (brand, date)
"""
