"""DuckDB reference queries for the serving jobs that do not use a fitted model."""

from demandloom.plans.shared_sql import FORECASTS_CTE, MAPE, PAIRS_CTE
from demandloom.schemas import MODEL_INPUTS

_FEATURE_FIELDS = ", ".join(
    f"try_cast(cells ->> '$[{index}]' AS DOUBLE) AS {name}"
    for index, name in enumerate(MODEL_INPUTS)
)

VALIDATED_REQUESTS_CTE = f"""
documents AS (
    SELECT DISTINCT request_id, received_at, content_type,
           if(json_valid(body), body, '0') AS document
    FROM scoring_requests),
checked AS (
    SELECT request_id, received_at, json_extract(document, '$.features[*]') AS matrix,
           CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'bad_content_type'
                WHEN json_type(document) <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_type(document, '$.features'), 'NULL') = 'NULL' THEN 'no_features'
                WHEN len(matrix) = 0
                  OR len(list_filter(matrix, lambda cells: json_array_length(cells) = 17))
                     <> len(matrix) THEN 'bad_shape'
                WHEN len(list_filter(
                         json_extract_string(document, '$.features[*][*]'),
                         lambda cell: NOT regexp_full_match(
                             cell, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?'))) > 0
                     THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM documents),
request_rows AS (
    SELECT request_id, received_at, row_no, {_FEATURE_FIELDS}
    FROM (SELECT request_id, received_at, generate_subscripts(matrix, 1)::INT AS row_no,
                 unnest(matrix) AS cells
          FROM checked WHERE status = 'ok'))"""

REQUEST_STATUSES = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT request_id, status, if(status = 'ok', len(matrix), NULL)::INT AS row_count FROM checked
"""

REQUEST_FEATURES = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT * EXCLUDE (received_at) FROM request_rows
"""

# Matches encode_forecast_responses before JSON encoding, whose number formatting is Spark-specific.
REGIONAL_PREDICTIONS = f"""
WITH {FORECASTS_CTE}
SELECT region, date, list(brand ORDER BY brand) AS brands,
       list(predicted ORDER BY brand) AS prediction
FROM forecasts WHERE model = 'champion' AND predicted IS NOT NULL GROUP BY region, date
"""

QUESTIONS_CTE = """
tokenized AS (
    SELECT DISTINCT lookup_id, asked_at,
           regexp_extract_all(question, '[^ \\t\\n\\v\\f\\r]+') AS tokens
    FROM forecast_lookups),
asked AS (
    SELECT lookup_id, asked_at,
           list_filter(tokens, lambda token: starts_with(token, 'brand='))[-1][7:] AS brand,
           list_filter(tokens, lambda token: starts_with(token, 'region='))[-1][8:] AS region,
           list_filter(tokens, lambda token: starts_with(token, 'month='))[-1][7:] AS month,
           try_cast(month || '-01' AS DATE) AS date,
           coalesce(
               list_bool_and(list_transform(tokens, lambda token: len(split(token, '=')) = 2))
               AND brand IS NOT NULL AND region IS NOT NULL AND date >= DATE '0001-01-01'
               AND regexp_full_match(month, '[0-9]{4}-[0-9]{2}'), false) AS is_good
    FROM tokenized)"""

LOOKUP_ANSWERS = f"""
WITH {PAIRS_CTE}, {QUESTIONS_CTE},
answered AS (
    SELECT lookup_id,
           CASE WHEN NOT is_good THEN 'bad_question'
                WHEN predicted IS NULL THEN 'not_found' ELSE 'ok' END AS status,
           if(is_good, floor(predicted), NULL)::BIGINT AS units,
           (SELECT {MAPE} / 100 FROM pairs WHERE model = 'champion') AS error
    FROM asked
    LEFT JOIN (SELECT * FROM forecasts WHERE model = 'champion') USING (date, brand, region))
SELECT lookup_id, status, units, units * (1 - error) AS band_low, units * (1 + error) AS band_high
FROM answered
"""
