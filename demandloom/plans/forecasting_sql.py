"""DuckDB reference queries for the forecasting jobs that do not use a fitted model."""

from demandloom.plans.shared_sql import NON_NULL_SALES_CTE

PEER_BASELINES = f"""
WITH {NON_NULL_SALES_CTE},
series AS (
    SELECT brand, region, tier, count(*) AS observations,
           max(sales) FILTER (date = (SELECT max(date) FROM sold)) AS latest_sales
    FROM sold LEFT JOIN brand_catalog USING (brand) GROUP BY brand, region, tier),
candidates AS (SELECT * FROM series WHERE observations >= 12 AND latest_sales IS NOT NULL),
compared AS (
    SELECT y.brand, y.region, y.observations,
           count(c.brand) AS in_region, count(c.brand) FILTER (c.tier = y.tier) AS in_tier,
           coalesce(avg(c.latest_sales) FILTER (c.tier = y.tier), avg(c.latest_sales)) AS mean
    FROM series y LEFT JOIN candidates c USING (region)
    WHERE y.observations < 12 GROUP BY y.brand, y.region, y.observations)
SELECT brand, region, (SELECT max(date) + INTERVAL 1 MONTH FROM sold)::DATE AS date, observations,
       CASE WHEN in_tier > 0 THEN 'tier' WHEN in_region > 0 THEN 'region' ELSE 'none' END AS basis,
       if(in_tier > 0, in_tier, in_region) AS peers, if(mean < 0, 0, mean) AS baseline
FROM compared
"""
