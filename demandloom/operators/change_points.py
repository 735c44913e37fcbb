"""Change point detection for level shifts in seasonally adjusted series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    greatest,
    inline,
    lag,
    lit,
    ln,
    min_by,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from demandloom.functions.arrays import array_mean
from demandloom.kernels import segments
from demandloom.operators.diagnostics import decompose
from demandloom.operators.panel import filter_known_sales
from demandloom.schemas import PANEL_KEY, SERIES_KEY

MIN_SEGMENT_LENGTH = 6

# The penalty per change point is this factor times ln(n) times the noise variance. The Schwarz
# criterion (BIC) uses 2, which gives too many false positives on autocorrelated noise.
PENALTY_FACTOR = 3.0


def merge_panels(history: DataFrame, recent: DataFrame, *extra_cols: str) -> DataFrame:
    """Union key, sales and ``extra_cols`` and deduplicate by key, preferring ``history``."""
    value_cols = ["sales", *extra_cols]
    ranked_dfs = [
        df.select(*PANEL_KEY, *value_cols, lit(rank).alias("rank"))
        for rank, df in enumerate((history, recent))
    ]
    preferred_values = (min_by(name, "rank").alias(name) for name in value_cols)
    return DataFrame.union(*ranked_dfs).groupBy(*PANEL_KEY).agg(*preferred_values)


def deseasonalize(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Return known sales divided by the seasonal index from ``history``, as ``value``.

    A series is left unadjusted unless all twelve of its indexes exist and are positive.
    """
    seasonal = col("seasonal")
    by_month = [
        F.max(when(F.month("date") == month, seasonal)) for month in range(1, 13)
    ]
    valid_indexes = when(F.min(seasonal) > 0, array(*by_month)).alias("indexes")
    indexes_df = decompose(history).groupBy(*SERIES_KEY).agg(valid_indexes)
    index = coalesce(element_at("indexes", F.month("date")), lit(1.0))
    joined_df = filter_known_sales(panel).join(indexes_df, SERIES_KEY, "left")
    return joined_df.select(*PANEL_KEY, (col("sales") / index).alias("value"))


def detect_level_segments(
    df: DataFrame,
    min_length: int = MIN_SEGMENT_LENGTH,
    penalty_factor: float = PENALTY_FACTOR,
) -> DataFrame:
    """Split each series' ``value`` into optimal constant-level segments.

    The segmentation exactly minimises the squared deviation from the segment means plus a penalty
    per change point. The noise variance in the penalty is half the mean squared first difference,
    which is robust to level shifts, floored at 1. Calendar gaps are ignored.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    noise_variance = greatest(avg(col("step") ** 2) / 2, lit(1.0))
    series_df = (
        df.withColumn("step", col("value") - lag("value").over(series_window))
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("date", "value"))).alias("points"),
            (penalty_factor * ln(count("*")) * noise_variance).alias("penalty"),
        )
    )
    udf = pandas_udf(segments.cheapest_starts, "array<int>").asNondeterministic()
    starts_df = series_df.withColumn(
        "starts", udf("points.value", "penalty", lit(min_length))
    )
    nested = starts_df.select(
        *SERIES_KEY, transform("starts", _segment_struct).alias("segments")
    )
    previous_level = get("segments", col("segment_no") - 2)["level"]
    exploded = nested.select("*", inline("segments"))
    return exploded.withColumn("level_shift", col("level") - previous_level).drop(
        "segments"
    )


def _segment_struct(start: Column, index: Column) -> Column:
    end = coalesce(get("starts", index + 1), size("points"))
    return struct(
        (index + 1).alias("segment_no"),
        get("points", start)["date"].alias("date_from"),
        get("points", end - 1)["date"].alias("date_to"),
        (end - start).cast("bigint").alias("observations"),
        array_mean(F.slice("points", start + 1, end - start)["value"]).alias("level"),
    )
