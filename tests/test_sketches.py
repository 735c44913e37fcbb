"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor, lit, make_date

from demandloom.operators import sketches
from demandloom.plans import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
)
from tests.building import values
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, quantile, sorted_values):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / sketches.QUANTILE_ACCURACY + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def query_sorted_values(query, data_dir):
    rows = (tuple(row.values()) for row in run_sql(query, data_dir).to_pylist())
    return {row[:2]: row[2] for row in rows}


def test_error_quantiles(spark, data_dir):
    groups = query_sorted_values(evaluation_sql.SORTED_ERRORS, data_dir)
    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert {row[:2]: row["pairs"] for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        for percentile in (50, 90, 99):
            assert_within_rank_error(
                row[f"ape_p{percentile}"], percentile / 100, groups[row[:2]]
            )


def test_coverage_is_exact_at_low_cardinality(spark, data_dir):
    exact = run_sql(dashboard_sql.EXACT_MARKET_COVERAGE, data_dir)
    assert_same_rows(dashboard.approx_market_coverage(spark, data_dir), exact)


def test_high_cardinality_coverage_is_within_tolerance_and_partition_independent(spark):
    def estimate_total_coverage(num_partitions):
        panel = spark.range(200_000, numPartitions=num_partitions).select(
            make_date(col("id") % 3 + 2020, lit(1), lit(1)).alias("date"),
            (col("id") % 2).cast("string").alias("brand"),
            floor(col("id") / 2).cast("string").alias("region"),
            lit(1).alias("sales"),
        )
        return (
            sketches.selling_coverage(panel)
            .filter("brand IS NULL AND year IS NULL")
            .first()[2:]
        )

    assert (
        estimate_total_coverage(2)
        == estimate_total_coverage(7)
        == pytest.approx((200_000, 100_000, 200_000), rel=0.03)
    )
