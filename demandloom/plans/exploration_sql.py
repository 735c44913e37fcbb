"""DuckDB reference queries for the exploration jobs."""

from itertools import combinations

from demandloom.plans.preparation_sql import FEATURE_TABLE
from demandloom.plans.shared_sql import NON_NULL_SALES_CTE
from demandloom.schemas import MODEL_INPUTS

DECOMPOSITION = f"""
WITH {NON_NULL_SALES_CTE},
trended AS (
    SELECT s.date, s.brand, s.region, s.sales,
           CASE WHEN count(*) = 13
                THEN sum(o.sales * if(abs(date_diff('month', o.date, s.date)) = 6, 1, 2)) / 24
           END AS trend
    FROM sold s
    JOIN sold o ON s.brand = o.brand AND s.region = o.region
               AND o.date BETWEEN s.date - INTERVAL 6 MONTH AND s.date + INTERVAL 6 MONTH
    GROUP BY s.date, s.brand, s.region, s.sales),
raw_indexes AS (
    SELECT brand, region, month(date) AS month, avg(sales / trend) AS raw_index
    FROM trended WHERE trend > 0 GROUP BY ALL),
indexes AS (
    SELECT *, raw_index / nullif(avg(raw_index) OVER own, 0) AS seasonal
    FROM raw_indexes WINDOW own AS (PARTITION BY brand, region)
    QUALIFY count(*) OVER own = 12 AND avg(raw_index) OVER own > 0)
SELECT t.*, seasonal,
       CASE WHEN trend > 0 AND seasonal > 0 THEN sales / (trend * seasonal) END AS remainder
FROM trended t
LEFT JOIN indexes i ON t.brand = i.brand AND t.region = i.region AND month(t.date) = i.month
"""

ANOMALIES = f"""
WITH residuals AS (
    SELECT date, brand, region, sales, trend * seasonal AS expected,
           stddev_samp(sales - trend * seasonal) OVER (PARTITION BY brand, region) AS s
    FROM ({DECOMPOSITION}) WHERE remainder IS NOT NULL)
SELECT date, brand, region, sales, expected, (sales - expected) / s AS score,
       if(sales > expected, 'spike', 'drop') AS direction
FROM residuals WHERE s >= 1e-6 AND abs(sales - expected) > 3 * s
"""

AUTOCORRELATION = f"""
WITH {NON_NULL_SALES_CTE},
centred AS (
    SELECT brand, region, date, sales, sales - avg(sales) OVER (PARTITION BY brand, region) AS d
    FROM sold),
kept AS (
    SELECT brand, region, count(*) AS n, sum(d * d) AS scatter, unnest(range(1, 25))::INT AS lag
    FROM centred GROUP BY brand, region HAVING count(*) >= 36 AND min(sales) < max(sales)),
products AS (
    SELECT a.brand, a.region, date_diff('month', b.date, a.date) AS lag, count(*) AS pairs,
           sum(a.d * b.d) AS product
    FROM centred a
    JOIN centred b ON a.brand = b.brand AND a.region = b.region
                  AND b.date BETWEEN a.date - INTERVAL 24 MONTH AND a.date
    GROUP BY ALL)
SELECT brand, region, kept.lag, coalesce(pairs, 0) AS pairs, coalesce(product, 0) / scatter AS acf,
       abs(acf) > 1.96 / sqrt(n) AS significant
FROM kept LEFT JOIN products USING (brand, region, lag)
"""

_PAIR_SUMMARIES = ",\n".join(
    f"""{{'feature_a': '{a}', 'feature_b': '{b}', 'row_count': regr_count({a}, {b})::BIGINT,
         'correlation': nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"""
    for a, b in combinations(sorted([*MODEL_INPUTS, "sales"]), 2)
)

CORRELATION_MATRIX = f"""
SELECT unnest(summaries, recursive := true)
FROM (SELECT [{_PAIR_SUMMARIES}] AS summaries FROM ({FEATURE_TABLE}))
"""

DESEASONALIZED_VALUES = f"""
WITH combined AS (
    FROM monthly_demand
    UNION FROM recent_demand ANTI JOIN monthly_demand USING (date, brand, region)),
usable_indexes AS (
    SELECT DISTINCT brand, region, month(date) AS month, seasonal FROM ({DECOMPOSITION})
    QUALIFY min(seasonal) OVER (PARTITION BY brand, region) > 0)
SELECT date, brand, region, sales / coalesce(seasonal, 1) AS value
FROM (SELECT *, month(date) AS month FROM combined WHERE sales IS NOT NULL)
LEFT JOIN usable_indexes USING (brand, region, month)
"""
