"""DuckDB reference queries for the ingestion jobs."""

from demandloom.plans.shared_sql import HISTORY_CTE, LATEST_UPDATES_CTE, PANEL_COLUMNS

_VALIDATED_FILES_CTE = f"""
split_files AS (
    SELECT DISTINCT file_id, declared_rows,
           list_filter(regexp_split_to_array(coalesce(content, ''), '\\r?\\n'),
                       lambda line: line <> '') AS lines
    FROM demand_files),
headed_files AS (SELECT *, coalesce(string_split(lines[1], ','), []) AS header FROM split_files),
checked_files AS (
    SELECT *,
           len(lines[2:]) AS records,
           len(list_filter(lines[2:], lambda line: len(string_split(line, ',')) <> len(header)))
               AS ragged_records,
           coalesce(array_to_string(
               list_filter(string_split('{PANEL_COLUMNS}', ', '),
                           lambda name: NOT list_contains(header, name)), ','), '')
               AS missing_columns,
           CASE WHEN len(lines) = 0 THEN 'empty'
                WHEN missing_columns <> '' THEN 'bad_schema'
                WHEN declared_rows <> records THEN 'count_mismatch'
                ELSE 'ok' END AS status
    FROM headed_files)"""

_FIELDS = ",\n".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in PANEL_COLUMNS.split(", ")
)

_VALID_RECORDS_CTE = f"""{_VALIDATED_FILES_CTE},
numbered_lines AS (
    SELECT file_id, status, header, unnest(range(1, len(lines))) AS record_no,
           string_split(unnest(lines[2:]), ',') AS fields
    FROM checked_files WHERE missing_columns = ''),
texts AS (
    SELECT file_id, status, record_no, {_FIELDS}
    FROM numbered_lines WHERE len(fields) = len(header)),
valid_records AS (
    SELECT file_id, status, record_no::INT AS record_no, try_cast(date AS DATE) AS date, brand,
           region, try_cast(sales AS BIGINT) AS sales, try_cast(price_avg AS BIGINT) AS price_avg,
           try_cast(promotion AS INT) AS promotion,
           try_cast(is_holiday_month AS INT) AS is_holiday_month, competitor_discount
    FROM texts t
    WHERE regexp_full_match(t.date, '[0-9]{{4}}-[0-9]{{2}}-01')
      AND try_cast(t.date AS DATE) >= DATE '0001-01-01'
      AND brand IS NOT NULL AND region IS NOT NULL
      AND list_bool_and(list_transform(
              [t.sales, t.price_avg, t.promotion, t.is_holiday_month],
              lambda number: number IS NULL OR regexp_full_match(number, '-?[0-9]{{1,9}}'))))"""

DELIVERED_RECORDS = f"""
WITH {_VALID_RECORDS_CTE}
SELECT * EXCLUDE (status), year(date)::INT AS year, month(date)::INT AS month FROM valid_records
"""

DELIVERY_REPORT = f"""
WITH {_VALIDATED_FILES_CTE}
SELECT file_id, status, records, ragged_records, missing_columns FROM checked_files
"""

APPENDED_HISTORY = f"""
WITH {HISTORY_CTE}, {_VALID_RECORDS_CTE}
SELECT {PANEL_COLUMNS}, NULL::BIGINT AS file_id FROM history
UNION ALL
SELECT {PANEL_COLUMNS}, file_id
FROM valid_records ANTI JOIN history USING (date, brand, region)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY date, brand, region ORDER BY file_id, record_no) = 1
"""

RESTATED_HISTORY = f"""
WITH {HISTORY_CTE}, {LATEST_UPDATES_CTE}
SELECT {PANEL_COLUMNS}, NULL::BIGINT AS update_id, 'kept' AS outcome
FROM history ANTI JOIN newest_updates USING (date, brand, region)
UNION ALL
SELECT {PANEL_COLUMNS}, update_id, 'replaced'
FROM newest_updates SEMI JOIN history USING (date, brand, region)
UNION ALL
SELECT {PANEL_COLUMNS}, update_id, 'inserted'
FROM newest_updates ANTI JOIN history USING (date, brand, region)
"""

ORDER_PANEL = """
WITH cells AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS date, p_brand AS brand, r_name AS region,
           count(*) AS lines, sum(l_quantity) AS units, sum(l_extendedprice) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON l_partkey = p_partkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
    GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(o_orderdate)),
                                  date_trunc('month', max(o_orderdate)),
                                  INTERVAL 1 MONTH))::DATE AS date
    FROM orders),
brand_months AS (
    SELECT date, unnest((SELECT list(DISTINCT p_brand) FROM part)) AS brand FROM months),
grid AS (SELECT *, unnest((SELECT list(DISTINCT r_name) FROM region)) AS region FROM brand_months)
SELECT date, brand, region, coalesce(lines, 0) AS line_count, coalesce(units, 0) AS sales,
       revenue / nullif(units, 0) AS price_avg, (month(date) IN (3, 4, 12))::INT AS is_holiday_month
FROM grid LEFT JOIN cells USING (date, brand, region)
WHERE brand IS NOT NULL AND region IS NOT NULL
"""

EXPORTED_SLICE = f"""
WITH {HISTORY_CTE}
SELECT row_number() OVER (ORDER BY brand, region, date) AS row_no, {PANEL_COLUMNS},
       year(date)::INT AS year, month(date)::INT AS month
FROM history
WHERE brand IN ('Orvanto', 'Kelbrix', 'Zumaveo', 'Éstrovan', 'eVolmi')
  AND region IN (SELECT region FROM region_catalog WHERE area IN ('coast', 'metro'))
  AND year(date) BETWEEN 2021 AND 2023
"""
