"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
    year,
)

from demandloom.functions import errors, policy

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Quantile points per distribution summary. The CDF error is at most half a step plus the rank
# error: 0.003 per summary, and 0.006 for the distance between two summaries.
SUMMARY_POINTS = 200

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def latency_percentiles(calls_df: DataFrame) -> DataFrame:
    """Compute median and tail latency per endpoint and day, and flag a p95 above the latency limit."""
    return (
        calls_df.dropna(subset="latency_ms")
        .groupBy("endpoint", to_date("called_at").alias("call_date"))
        .agg(
            count("*").alias("timed_calls"),
            F.max("latency_ms").alias("max_ms"),
            *_quantiles(
                col("latency_ms"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
        .withColumn("over_limit", col("p95_ms") > policy.LATENCY_LIMIT_MS)
    )


def error_quantiles(pairs_df: DataFrame) -> DataFrame:
    """Compute the median and tail absolute percentage error per model and month."""
    return (
        pairs_df.filter(col("sales") != 0)
        .groupBy("model", "date")
        .agg(
            count("*").alias("pairs"),
            *_quantiles(
                errors.ape(), {"ape_p50": 0.5, "ape_p90": 0.9, "ape_p99": 0.99}
            ),
        )
    )


def summarize_distributions(
    df: DataFrame, features: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Count non-null ``values`` and compute evenly spaced quantile ``points`` per group and ``feature``."""
    probabilities = [(step + 0.5) / SUMMARY_POINTS for step in range(SUMMARY_POINTS)]
    points = percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    return (
        df.unpivot(list(group_by), list(features), "feature", "value")
        .dropna(subset="value")
        .groupBy(*group_by, "feature")
        .agg(count("*").alias("values"), points.alias("points"))
    )


def summary_distances(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between each current summary and its baseline.

    ``current_df`` has the baseline's grouping columns and may have others, such as the date.
    """
    join_keys = baseline_df.drop("values", "points").columns
    group_keys = [
        *current_df.drop("values", "points").columns,
        "ref_count",
        "cur_count",
    ]
    joined_df = current_df.withColumnsRenamed(
        {"values": "cur_count", "points": "cur_points"}
    ).join(
        baseline_df.withColumnsRenamed({"values": "ref_count", "points": "ref_points"}),
        join_keys,
    )
    points_df = joined_df.select(
        *group_keys,
        posexplode(concat("ref_points", "cur_points")).alias("index", "point"),
    )
    step = when(col("index") < SUMMARY_POINTS, 1).otherwise(-1)
    # The default RANGE frame includes ties, so equal points get the same running total.
    cumulative_diff = F.sum(step).over(Window.partitionBy(*group_keys).orderBy("point"))
    return (
        points_df.withColumn("lead", cumulative_diff)
        .groupBy(*group_keys)
        .agg((F.max(F.abs("lead")) / SUMMARY_POINTS).alias("ks_estimate"))
    )


def selling_coverage(panel_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct regions and series with positive sales by brand and year.

    Subtotal rows have null keys. They merge the per-group theta sketches, whose estimates do not
    depend on row order.
    """
    hashed_keys = {
        "active_regions": xxhash64("region"),
        "active_series": xxhash64("brand", "region"),
    }
    sketches_df = (
        panel_df.filter(col("sales") > 0)
        .groupBy("brand", year("date").alias("year"))
        .agg(
            F.sum("sales").alias("sales"),
            *(
                theta_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    return sketches_df.cube("brand", "year").agg(
        F.sum("sales").alias("sales"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in hashed_keys
        ),
    )


def _quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
