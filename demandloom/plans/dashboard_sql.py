"""DuckDB reference queries for the dashboard jobs."""

from demandloom.plans.shared_sql import HISTORY_CTE, NON_NULL_SALES_CTE

_UPLIFT = """
    100 * (avg(sales) FILTER (promotion = 1) / nullif(avg(sales) FILTER (promotion = 0), 0) - 1)"""

HEADLINE_KPIS = f"""
WITH {NON_NULL_SALES_CTE},
brands AS (SELECT brand, sum(sales) AS total FROM sold GROUP BY brand),
years AS (SELECT year(date) AS year, sum(sales) AS total FROM sold GROUP BY 1),
growth AS (
    SELECT max(year) - min(year) AS span,
           arg_max(total, year) / nullif(arg_min(total, year), 0) AS overall,
           arg_max(total, year) / nullif(
               (SELECT total FROM years WHERE year = (SELECT max(year) - 1 FROM years)), 0)
               AS latest
    FROM years)
SELECT sum(sales)::BIGINT AS total_sales,
       (SELECT brand FROM brands ORDER BY total DESC, brand LIMIT 1) AS top_brand,
       100 * (SELECT max(total) FROM brands) / nullif(sum(sales), 0) AS top_share_pct,
       (SELECT monthname(min(date)) FROM sold GROUP BY month(date)
        ORDER BY avg(sales) DESC, month(date) LIMIT 1) AS peak_month,
       {_UPLIFT} AS promo_uplift_pct,
       (SELECT if(span = 0, 0, 100 * (latest - 1)) FROM growth) AS yoy_growth_pct,
       (SELECT 100 * (pow(overall, 1 / greatest(span, 1)) - 1) FROM growth WHERE overall >= 0)
           AS cagr_pct
FROM sold HAVING count(*) > 0
"""

KPIS_PER_FILTER = f"""
WITH {NON_NULL_SALES_CTE},
filter_regions AS (
    SELECT DISTINCT * FROM (
        SELECT filter_id, brands, year_from, year_to,
               unnest(coalesce(regions, (SELECT list(DISTINCT region) FROM sold))) AS region
        FROM saved_filters)),
selected AS (
    SELECT filter_id, date, brand, sales, promotion
    FROM filter_regions JOIN sold USING (region)
    WHERE (brands IS NULL OR list_contains(brands, brand))
      AND (year_from IS NULL OR year(date) >= year_from)
      AND (year_to IS NULL OR year(date) <= year_to)),
top_brands AS (
    SELECT filter_id, brand AS top_brand, sum(sales) AS top_sales
    FROM selected GROUP BY filter_id, brand
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY sum(sales) DESC, brand) = 1),
peaks AS (
    SELECT filter_id, month(date)::INT AS peak_month
    FROM selected GROUP BY filter_id, month(date)
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY avg(sales) DESC, month(date)) = 1),
totals AS (
    SELECT filter_id, count(*) AS row_count, sum(sales)::BIGINT AS total_sales,
           {_UPLIFT} AS promo_uplift_pct
    FROM selected GROUP BY filter_id)
SELECT filter_id, row_count, total_sales, top_brand,
       100 * top_sales / nullif(total_sales, 0) AS top_share_pct, peak_month, promo_uplift_pct
FROM totals JOIN top_brands USING (filter_id) JOIN peaks USING (filter_id)
"""

SELECTOR_CHOICES = "UNION ALL".join(f"""
SELECT '{dimension}' AS dimension, {dimension} AS choice,
       row_number() OVER (ORDER BY {dimension}) AS sort_order,
       min(year(date))::INT AS first_year, max(year(date))::INT AS last_year
FROM monthly_demand GROUP BY {dimension}
""" for dimension in ("brand", "region"))

MARKET_SERIES = f"""
WITH {HISTORY_CTE},
market AS (
    SELECT date, coalesce(sum(sales), 0)::BIGINT AS sales, count(sales) AS reporting_series
    FROM history GROUP BY date)
SELECT m.*, m.sales - a.sales AS diff_1, m.sales - b.sales AS diff_12
FROM market m
LEFT JOIN market a ON a.date = m.date - INTERVAL 1 MONTH
LEFT JOIN market b ON b.date = m.date - INTERVAL 12 MONTH
"""

BRAND_TREND = f"""
WITH {HISTORY_CTE},
monthly AS (SELECT date, brand, coalesce(sum(sales), 0)::BIGINT AS sales FROM history GROUP BY ALL)
SELECT *, 100 * sales / nullif(sum(sales) OVER (PARTITION BY date), 0) AS share_pct,
       (rank() OVER (PARTITION BY date ORDER BY sales DESC))::INT AS sales_rank
FROM monthly
"""

BRAND_RANKING = f"""
WITH {HISTORY_CTE},
series AS (
    SELECT brand, region, coalesce(sum(sales), 0)::BIGINT AS total FROM history GROUP BY ALL),
brands AS (
    SELECT brand, sum(total)::BIGINT AS sales,
           first(region ORDER BY total DESC, region) AS top_region, max(total) AS top_region_sales
    FROM series GROUP BY brand)
SELECT brand, sales, 100 * sales / nullif(sum(sales) OVER (), 0) AS share_pct,
       (row_number() OVER (ORDER BY sales DESC, brand))::INT AS sales_rank,
       top_region, top_region_sales
FROM brands
"""

REGION_TOTALS = f"""
WITH {HISTORY_CTE},
regions AS (SELECT region, coalesce(sum(sales), 0)::BIGINT AS sales FROM history GROUP BY region)
SELECT *, row_number() OVER (ORDER BY sales, region) AS sort_order,
       sort_order = 1 AS is_bottom, sort_order = count(*) OVER () AS is_top,
       max(sales) OVER () / nullif(sales, 0) AS leader_ratio
FROM regions
"""

SEASONAL_PROFILE = f"""
WITH {NON_NULL_SALES_CTE},
means AS (
    SELECT brand, month(date)::INT AS month, strftime(min(date), '%b') AS month_name,
           avg(sales) AS mean_sales
    FROM sold GROUP BY GROUPING SETS ((brand, month(date)), (month(date))))
SELECT *,
       row_number() OVER (PARTITION BY brand ORDER BY mean_sales DESC, month) = 1 AS is_peak,
       row_number() OVER (PARTITION BY brand ORDER BY mean_sales, month) = 1 AS is_trough,
       100 * (max(mean_sales) OVER own / nullif(min(mean_sales) OVER own, 0) - 1)
           AS peak_over_trough_pct
FROM means WINDOW own AS (PARTITION BY brand)
"""

PROMOTION_EFFECT = f"""
WITH {NON_NULL_SALES_CTE},
means AS (
    SELECT brand, promotion, count(*) AS row_count, avg(sales) AS mean_sales
    FROM sold WHERE promotion IN (0, 1) GROUP BY GROUPING SETS ((brand, promotion), (promotion)))
SELECT m.brand, m.promotion, if(m.promotion = 1, 'Promotion', 'No Promo') AS label, m.row_count,
       m.mean_sales, 100 * (m.mean_sales / nullif(plain.mean_sales, 0) - 1) AS uplift_pct
FROM means m
LEFT JOIN means plain ON m.brand IS NOT DISTINCT FROM plain.brand
                     AND plain.promotion = m.promotion - 1
"""

ANNUAL_GROWTH = f"""
WITH {HISTORY_CTE},
years AS (
    SELECT year(date)::INT AS year, brand, coalesce(sum(sales), 0)::BIGINT AS sales,
           count(DISTINCT date)::INT AS months_present
    FROM history GROUP BY GROUPING SETS ((year(date), brand), (year(date))))
SELECT y.*, 100 * (y.sales / nullif(p.sales, 0) - 1) AS yoy_growth_pct
FROM years y LEFT JOIN years p ON y.brand IS NOT DISTINCT FROM p.brand AND p.year = y.year - 1
"""

SERIES_GROWTH = f"""
WITH {NON_NULL_SALES_CTE},
years AS (
    SELECT brand, region, year(date)::INT AS year, sum(sales)::BIGINT AS total
    FROM sold GROUP BY ALL),
ends AS (
    SELECT brand, region, min(year) AS first_year, max(year) AS last_year,
           arg_min(total, year) AS first_sales, arg_max(total, year) AS last_sales
    FROM years GROUP BY ALL)
SELECT e.*,
       CASE WHEN first_sales > 0 AND last_sales >= 0
            THEN 100 * (pow(last_sales / first_sales, 1 / greatest(last_year - first_year, 1)) - 1)
       END AS cagr_pct,
       if(first_year = last_year, 0, 100 * (last_sales / nullif(p.total, 0) - 1)) AS yoy_growth_pct,
       coalesce(first_year < last_year AND yoy_growth_pct <= 0, false) AS needs_review
FROM ends e
LEFT JOIN years p ON e.brand = p.brand AND e.region = p.region AND p.year = e.last_year - 1
"""

# The exact counts that approx_market_coverage estimates.
EXACT_MARKET_COVERAGE = f"""
WITH {NON_NULL_SALES_CTE}
SELECT brand, year(date)::INT AS year, sum(sales)::BIGINT AS sales,
       count(DISTINCT region) AS active_regions, count(DISTINCT (brand, region)) AS active_series
FROM sold WHERE sold.sales > 0 GROUP BY CUBE (brand, year(date)) HAVING count(*) > 0
"""

ADJUSTED_DEMAND = f"""
WITH {HISTORY_CTE}
SELECT date, brand, region, sales,
       (1 + 0.02::DOUBLE * (year(date) - 2018)) * season_factors[month(date)]
           * (1 + 0.15::DOUBLE * promotion) * (1 + 0.12::DOUBLE * is_holiday_month) AS factor,
       sales / nullif(factor, 0) AS adjusted_sales,
       base_units * demand_factor AS planned_base,
       adjusted_sales / nullif(planned_base, 0) AS vs_plan
FROM history LEFT JOIN brand_catalog USING (brand) LEFT JOIN region_catalog USING (region)
"""
