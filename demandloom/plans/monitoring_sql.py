"""DuckDB reference queries for the monitoring jobs."""

from demandloom.plans.shared_sql import (
    FORECASTS_CTE,
    HISTORY_CTE,
    MAPE,
    RECENT_CTE,
    STATUS,
)

_REFERENCE_CURRENT_CTE = f"""{HISTORY_CTE}, {RECENT_CTE},
sides AS (SELECT *, true AS is_ref FROM history UNION ALL SELECT *, false FROM recent)"""

_FEATURE_VALUES_CTE = """
points AS (
    SELECT * FROM (SELECT brand, date, is_ref, sales, price_avg FROM sides)
    UNPIVOT (x FOR feature IN (sales, price_avg)))"""


def _build_drift_cte(keys: str, bins: int) -> str:
    return f"""{_FEATURE_VALUES_CTE},
summary AS (
    SELECT {keys}, count(*) FILTER (is_ref) AS ref_count, count(*) FILTER (NOT is_ref) AS cur_count,
           avg(x) FILTER (is_ref) AS ref_mean, avg(x) FILTER (NOT is_ref) AS cur_mean,
           stddev_pop(x) FILTER (is_ref) AS ref_std,
           abs(cur_mean - ref_mean) / (ref_std + 1e-8) AS mean_shift_std,
           if(min(x) FILTER (is_ref) = max(x) FILTER (is_ref), 0.5, 0)::DOUBLE AS margin,
           min(x) FILTER (is_ref) - margin AS lo, max(x) FILTER (is_ref) + margin AS hi
    FROM points GROUP BY {keys}),
binned AS (
    SELECT {keys}, (hi - lo) / {bins} AS width,
           least(floor({bins} * (x - lo) / (hi - lo)), {bins} - 1) AS bin,
           count(*) FILTER (is_ref) AS a, count(*) FILTER (NOT is_ref) AS b
    FROM points JOIN summary USING ({keys}) WHERE x BETWEEN lo AND hi GROUP BY ALL),
shares AS (
    SELECT *, a / nullif(sum(a) OVER own, 0) AS p, b / nullif(sum(b) OVER own, 0) AS q
    FROM binned WINDOW own AS (PARTITION BY {keys})),
divergence AS (
    SELECT {keys}, sum(b) AS in_range,
           sum((p - q) / width * ln((p / width + 1e-8) / (q / width + 1e-8))) / 2 AS kl_density,
           sum((p - q) * ln((p + 1e-8) / (q + 1e-8))) / 2 AS kl_mass
    FROM shares GROUP BY {keys}),
drift AS (SELECT * FROM summary LEFT JOIN divergence USING ({keys}))"""


_DRIFT_FEATURES_SUBQUERY = "(SELECT unnest(['sales', 'price_avg']) AS feature)"

MONITOR_FINDINGS = f"""
WITH {_REFERENCE_CURRENT_CTE}, {FORECASTS_CTE}, {_build_drift_cte("feature", 20)},
findings AS (
    SELECT feature, ref_mean, cur_mean, mean_shift_std, kl_density AS kl_divergence,
           mean_shift_std > 2 AS drifted,
           (SELECT {MAPE} FROM forecasts JOIN recent USING (date, brand, region)
            WHERE model = 'champion') AS mape
    FROM {_DRIFT_FEATURES_SUBQUERY} LEFT JOIN drift USING (feature))
SELECT *, {STATUS} AS mape_action FROM findings
"""

TRAINING_WINDOW_DRIFT = f"""
WITH {HISTORY_CTE},
sides AS (
    SELECT *, year(date) <= 2022 AS is_ref FROM history
    WHERE year(date) <= 2022 OR year(date) = 2024),
{_build_drift_cte("feature", 25)}
SELECT feature, coalesce(ref_count, 0) AS ref_count, coalesce(cur_count, 0) AS cur_count, ref_mean,
       cur_mean, ref_std, mean_shift_std, kl_density AS kl_divergence, mean_shift_std > 2 AS drifted
FROM {_DRIFT_FEATURES_SUBQUERY} LEFT JOIN drift USING (feature)
"""

BRAND_DRIFT = f"""
WITH {_REFERENCE_CURRENT_CTE}, {_build_drift_cte("brand, feature", 20)}
SELECT brand, feature, mean_shift_std, mean_shift_std > 2 AS drifted, kl_density, kl_mass,
       (cur_count - in_range) / cur_count AS out_of_range_share
FROM drift WHERE ref_count > 0 AND cur_count > 0
"""

SHARED_HISTOGRAMS = f"""
WITH {_REFERENCE_CURRENT_CTE}, {_FEATURE_VALUES_CTE},
ranges AS (
    SELECT feature, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi
    FROM points GROUP BY feature),
binned AS (
    SELECT feature, least(floor(30 * (x - lo) / (hi - lo)), 29)::INT AS bin,
           count(*) FILTER (is_ref) AS a, count(*) FILTER (NOT is_ref) AS b
    FROM points JOIN ranges USING (feature) GROUP BY ALL),
grid AS (SELECT *, (hi - lo) / 30 AS width, unnest(range(30))::INT AS bin FROM ranges)
SELECT feature, bin, lo + bin * width AS bin_from, lo + (bin + 1) * width AS bin_to,
       coalesce(a, 0) AS ref_count, coalesce(b, 0) AS cur_count
FROM grid LEFT JOIN binned USING (feature, bin)
"""

KOLMOGOROV_SMIRNOV = f"""
WITH {_REFERENCE_CURRENT_CTE}, {_FEATURE_VALUES_CTE},
gaps AS (
    SELECT feature, x,
           sum(is_ref::INT) OVER own AS n, sum((NOT is_ref)::INT) OVER own AS m,
           abs(sum(is_ref::INT) OVER (own ORDER BY x) * m
               - sum((NOT is_ref)::INT) OVER (own ORDER BY x) * n) AS gap
    FROM points WINDOW own AS (PARTITION BY feature))
SELECT feature, n::BIGINT AS ref_count, m::BIGINT AS cur_count, gap / (n * m) AS ks_statistic,
       x AS at_value, 1.358 * sqrt((n + m) / (n * m)) AS critical_value,
       ks_statistic > critical_value AS drifted
FROM gaps WHERE n > 0 AND m > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gap DESC, x) = 1
"""

# Matches categorical_drift_tests without the p-value, which DuckDB has no function to compute.
CHI_SQUARE_STATISTICS = f"""
WITH {_REFERENCE_CURRENT_CTE},
cells AS (
    SELECT feature, x, count(*) FILTER (is_ref) AS a, count(*) FILTER (NOT is_ref) AS b
    FROM (SELECT is_ref, brand, region, promotion::VARCHAR AS promotion,
                 is_holiday_month::VARCHAR AS is_holiday_month, competitor_discount FROM sides)
    UNPIVOT (x FOR feature IN (brand, region, promotion, is_holiday_month, competitor_discount))
    GROUP BY feature, x),
expected AS (
    SELECT *, (a + b) * sum(a) OVER own / sum(a + b) OVER own AS expected_a,
           (a + b) * sum(b) OVER own / sum(a + b) OVER own AS expected_b
    FROM cells WINDOW own AS (PARTITION BY feature))
SELECT feature, count(*) AS categories,
       sum(pow(a - expected_a, 2) / expected_a + pow(b - expected_b, 2) / expected_b) AS chi_square,
       count(*) - 1 AS degrees_of_freedom
FROM expected WHERE expected_a > 0 AND expected_b > 0 GROUP BY feature
"""

RANKED_SHIFTS = f"""
WITH {_REFERENCE_CURRENT_CTE},
points AS (
    SELECT * FROM sides UNPIVOT (x FOR feature IN (sales, price_avg, promotion, is_holiday_month))),
training AS (
    SELECT brand, feature, avg(x) AS ref_mean, stddev_pop(x) AS ref_std
    FROM points WHERE is_ref GROUP BY ALL),
quarters AS (
    SELECT brand, year(date) || 'Q' || quarter(date) AS quarter_label, feature, avg(x) AS cur_mean
    FROM points WHERE NOT is_ref GROUP BY ALL)
SELECT brand, quarter_label, feature, ref_mean, cur_mean,
       abs(cur_mean - ref_mean) / (ref_std + 1e-8) AS mean_shift_std, mean_shift_std > 2 AS drifted,
       (row_number() OVER (PARTITION BY brand, quarter_label
                           ORDER BY mean_shift_std DESC, feature))::INT AS shift_rank
FROM quarters JOIN training USING (brand, feature)
"""

UPLIFT_CHANGE = f"""
WITH {_REFERENCE_CURRENT_CTE},
uplifts AS (
    SELECT brand, region, is_ref, avg(sales) FILTER (promotion = 0) AS plain,
           100 * (avg(sales) FILTER (promotion = 1) / nullif(plain, 0) - 1) AS uplift
    FROM sides GROUP BY brand, region, is_ref HAVING plain > 0 AND uplift IS NOT NULL)
SELECT brand, count(*) AS series, median(r.uplift) AS ref_uplift_pct,
       median(c.uplift) AS cur_uplift_pct, cur_uplift_pct - ref_uplift_pct AS change_points
FROM uplifts r JOIN uplifts c USING (brand, region)
WHERE r.is_ref AND NOT c.is_ref GROUP BY brand
"""

# The exact KS distances that approx_drift_ks estimates.
EXACT_MONTHLY_DISTANCES = f"""
WITH {_REFERENCE_CURRENT_CTE}, {_FEATURE_VALUES_CTE},
months AS (SELECT DISTINCT brand, date, feature FROM points WHERE NOT is_ref),
compared AS (
    SELECT brand, date, feature, is_ref, x FROM points WHERE NOT is_ref
    UNION ALL
    SELECT brand, months.date, feature, is_ref, x
    FROM points JOIN months USING (brand, feature) WHERE is_ref),
gaps AS (
    SELECT brand, date, feature,
           sum(is_ref::INT) OVER own AS n, sum((NOT is_ref)::INT) OVER own AS m,
           abs(sum(is_ref::INT) OVER (own ORDER BY x) / nullif(n, 0)
               - sum((NOT is_ref)::INT) OVER (own ORDER BY x) / m) AS gap
    FROM compared WINDOW own AS (PARTITION BY brand, date, feature))
SELECT brand, date, feature, n::BIGINT AS ref_count, m::BIGINT AS cur_count, max(gap) AS ks_estimate
FROM gaps WHERE n > 0 GROUP BY ALL
"""

# The sorted latencies whose quantiles approx_latency_percentiles estimates.
SORTED_LATENCIES = """
SELECT endpoint, called_at::DATE AS call_date, list_sort(list(latency_ms)) AS latencies
FROM (SELECT DISTINCT * FROM endpoint_log) WHERE latency_ms IS NOT NULL GROUP BY ALL
"""
