"""DuckDB reference query for retraining on the corrected history, excluding predictions."""

from demandloom.plans.ingestion_sql import RESTATED_HISTORY
from demandloom.plans.shared_sql import HISTORY_CTE

_LAGGED = """
    SELECT date, brand, region, sales, lag(sales, 1) OVER own AS lag_1,
           lag(sales, 3) OVER own AS lag_3, lag(sales, 12) OVER own AS lag_12
    FROM {} WINDOW own AS (PARTITION BY brand, region ORDER BY date)
    QUALIFY lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_12 IS NOT NULL"""

CORRECTED_HOLDOUT = f"""
WITH {HISTORY_CTE},
corrected AS ({RESTATED_HISTORY}),
original AS ({_LAGGED.format("history")}),
rebuilt AS ({_LAGGED.format("corrected")}),
labelled AS (
    SELECT *, dense_rank() OVER (ORDER BY date DESC) <= 3 AS is_held_out
    FROM rebuilt WHERE sales IS NOT NULL)
SELECT unnest(['trees_a', 'trees_b']) AS model, * EXCLUDE is_held_out,
       (SELECT count(*) FROM (FROM original EXCEPT FROM rebuilt)) AS stale_rows,
       (SELECT count(*) FROM labelled WHERE NOT is_held_out) AS train_rows,
       (SELECT sum(sales)::BIGINT FROM labelled WHERE NOT is_held_out) AS train_sales
FROM labelled WHERE is_held_out AND train_rows > 0
"""
