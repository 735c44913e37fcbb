"""DuckDB reference queries for the preparation jobs."""

from demandloom.plans.shared_sql import (
    HISTORY_CTE,
    LAGS_BY_AGE,
    PANEL_COLUMNS,
    RECENT_CTE,
    NON_NULL_SALES_CTE,
)
from demandloom.schemas import MODEL_INPUTS

_CODES_CTE = ",\n".join(
    f"""{code}s AS (
    SELECT {category}, (row_number() OVER (ORDER BY {category}) - 1)::INT AS {code}
    FROM (SELECT DISTINCT {category} FROM monthly_demand WHERE {category} IS NOT NULL))"""
    for category, code in (
        ("brand", "brand_code"),
        ("region", "region_code"),
        ("competitor_discount", "comp_disc_code"),
    )
)
_JOIN_CODES = """
    LEFT JOIN brand_codes USING (brand)
    LEFT JOIN region_codes USING (region)
    LEFT JOIN comp_disc_codes USING (competitor_discount)"""
_CODE_COLUMNS = """
    coalesce(brand_code, -1) AS brand_code, coalesce(region_code, -1) AS region_code,
    coalesce(comp_disc_code, -1) AS comp_disc_code"""

_FEATURES_CTE = f"""{_CODES_CTE},
features AS (
    SELECT {PANEL_COLUMNS}, {_CODE_COLUMNS},
           month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year,
           (month(date) = 12)::INT AS is_year_end, (quarter(date) = 1)::INT AS is_q1,
           lag(sales, 1) OVER series AS lag_1,
           lag(sales, 3) OVER series AS lag_3,
           lag(sales, 12) OVER series AS lag_12,
           avg(sales) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
           avg(sales) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
           stddev_samp(sales) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS rolling_std_3
    FROM panel {_JOIN_CODES}
    WINDOW series AS (PARTITION BY brand, region ORDER BY date)
    QUALIFY lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_12 IS NOT NULL)"""

FEATURE_TABLE = f"""
WITH panel AS (SELECT DISTINCT * FROM monthly_demand), {_FEATURES_CTE}
SELECT * FROM features
"""

NEW_FEATURE_ROWS = f"""
WITH {HISTORY_CTE}, {RECENT_CTE},
panel AS (
    SELECT * FROM history
    UNION ALL
    SELECT * FROM recent ANTI JOIN history USING (date, brand, region)),
{_FEATURES_CTE}
SELECT * FROM features ANTI JOIN history USING (date, brand, region)
"""

ENCODED_RECENT_ROWS = f"""
WITH {RECENT_CTE}, {_CODES_CTE}
SELECT date, brand, region, {_CODE_COLUMNS},
       brand_codes.brand_code IS NULL OR region_codes.region_code IS NULL
           OR (competitor_discount IS NOT NULL AND comp_disc_codes.comp_disc_code IS NULL)
           AS has_unseen
FROM recent {_JOIN_CODES}
"""

CALENDAR_LAGS = f"""
WITH {HISTORY_CTE},
earlier AS (
    SELECT h.date, h.brand, h.region, h.sales, e.sales AS past,
           date_diff('month', e.date, h.date) AS age
    FROM history h
    JOIN history e ON h.brand = e.brand AND h.region = e.region
                  AND e.date BETWEEN h.date - INTERVAL 12 MONTH AND h.date)
SELECT date, brand, region, sales, {LAGS_BY_AGE}
FROM earlier GROUP BY date, brand, region, sales
"""

FILLED_PANEL = f"""
WITH {HISTORY_CTE},
grid AS (
    SELECT brand, region, min(date) AS opened, max(date) AS closed,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH)
                   FROM monthly_demand))::DATE AS date
    FROM history GROUP BY brand, region),
joined AS (
    SELECT *, history.date IS NOT NULL AS observed
    FROM grid LEFT JOIN history USING (date, brand, region))
SELECT date, brand, region, if(observed, sales, 0) AS sales, price_avg,
       if(observed, promotion, 0) AS promotion,
       if(observed, is_holiday_month, (month(date) IN (3, 4, 12))::INT) AS is_holiday_month,
       competitor_discount,
       CASE WHEN observed THEN 'observed'
            WHEN date BETWEEN opened AND closed THEN 'gap'
            ELSE 'outside' END AS state
FROM joined
"""

MONTH_CALENDAR = """
WITH months AS (
    SELECT min(date) AS opened, max(date) AS closed,
           unnest(generate_series(min(date), max(date) + INTERVAL 12 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS date
    FROM monthly_demand)
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       (month(date) = 12)::INT AS is_year_end, (quarter(date) = 1)::INT AS is_q1,
       (month(date) IN (3, 4, 12))::INT AS is_holiday_month,
       year(date) || 'Q' || quarter(date) AS quarter_label, monthname(date) AS month_name,
       strftime(date, '%b %Y') AS month_label, (year(date) - year(opened))::INT AS year_index,
       1 + 0.02::DOUBLE * year_index AS trend_factor,
       greatest(date_diff('month', closed, date), 0)::INT AS horizon
FROM months
"""

DATASET_PROFILE = "UNION ALL".join(
    f"""
SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {table}) AS raw_rows,
       count(*) AS distinct_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT year(date)) AS years, count(DISTINCT brand) AS brands,
       count(DISTINCT region) AS regions, count(DISTINCT (brand, region)) AS series,
       count(*) - count(sales) AS null_sales, count(*) - count(price_avg) AS null_prices,
       (SELECT coalesce(sum(missing), 0)::BIGINT FROM (
           SELECT date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date) AS missing
           FROM {table} GROUP BY brand, region)) AS missing_months
FROM (SELECT DISTINCT * FROM {table})
"""
    for dataset, table in (
        ("reference", "monthly_demand"),
        ("current", "recent_demand"),
    )
)

TIME_SPLITS = f"""
WITH {HISTORY_CTE}
SELECT date, brand, region, sales,
       CASE WHEN year(date) < 2023 THEN 'train' WHEN year(date) = 2023 THEN 'val'
            WHEN year(date) = 2024 THEN 'test' ELSE 'unused' END AS split,
       year(date) <= 2023 AS in_final_fit,
       CASE WHEN year(date) <= 2022 THEN 'reference'
            WHEN year(date) = 2024 THEN 'current' END AS drift_side
FROM history
"""

FOLD_BASELINES = f"""
WITH {NON_NULL_SALES_CTE},
numbered AS (
    SELECT s.date, s.sales, e.sales AS earlier, dense_rank() OVER (ORDER BY s.date) AS place,
           (SELECT count(DISTINCT date) FROM sold) AS n
    FROM sold s
    LEFT JOIN sold e ON s.brand = e.brand AND s.region = e.region
                    AND e.date = s.date - INTERVAL 12 MONTH),
folded AS (SELECT *, n // 6 AS run, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered),
sided AS (
    SELECT *, place > n - (6 - fold) * run AS is_val
    FROM folded WHERE run > 0 AND place <= n - (5 - fold) * run)
SELECT fold,
       min(date) FILTER (NOT is_val) AS train_from, max(date) FILTER (NOT is_val) AS train_to,
       min(date) FILTER (is_val) AS val_from, max(date) FILTER (is_val) AS val_to,
       count(*) FILTER (NOT is_val) AS train_rows, count(*) FILTER (is_val) AS val_rows,
       100 * avg(abs((sales - earlier) / nullif(sales, 0))) FILTER (is_val) AS baseline_mape
FROM sided GROUP BY fold
"""

_STANDARDIZED_INPUTS = ",\n".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training) AS {name}"""
    for name in MODEL_INPUTS
)

STANDARDIZED_FEATURES = f"""
WITH feature_table AS MATERIALIZED ({FEATURE_TABLE}),
training AS (SELECT * FROM feature_table WHERE date < DATE '2024-01-01')
SELECT date, brand, region, {_STANDARDIZED_INPUTS}
FROM feature_table WHERE year(date) = 2024
"""
