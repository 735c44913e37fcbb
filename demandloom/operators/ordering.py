"""Row numbers, running totals and medians within groups too large for one task.

A window function sends a whole group to one task. Here rows are instead range-partitioned into
sorted blocks, each block is aggregated, and the cumulative block offsets are joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from demandloom.operators.joins import broadcast_if_small
from demandloom.session import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its non-null group, and the ``group_size``.

    ``order_by`` should be unique within a group, because tied rows cannot be split across blocks.
    Without groups, the result is sorted by ``position`` across and within partitions.
    """
    partitioned = _range_partition(df, groups, order_by)
    block_stats = partitioned.groupBy(*groups, "_block").agg(
        count("*").alias("size"), F.min("_place").alias("start")
    )
    offsets = block_stats.select(
        *groups,
        "_block",
        (_sum_preceding_blocks("size", groups) - col("start") + 1).alias("_offset"),
        F.sum("size").over(Window.partitionBy(*groups)).alias("group_size"),
    )
    position = (col("_place") + col("_offset")).alias("position")
    return _join_offsets(partitioned, offsets, groups).select(
        *df.columns, position, "group_size"
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``<col>_so_far`` and ``<col>_total`` within each group."""
    partitioned = _range_partition(df, groups, order_by)
    block_sums = partitioned.groupBy(*groups, "_block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = block_sums.select(
        *groups,
        "_block",
        *(
            _sum_preceding_blocks(name, groups).alias(f"_{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*groups)).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _join_offsets(partitioned, offsets, groups).select(
        *df.columns,
        *(
            (col(f"_{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def exact_medians(
    df: DataFrame, value_col: str, groups: Sequence[str], row_id: str
) -> DataFrame:
    """Compute each group's ``median`` and ``group_size``; ``row_id`` breaks ties to avoid skew."""
    numbered = number_rows(
        df.filter(col(value_col).isNotNull()), [value_col, row_id], groups
    )
    is_middle_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    return (
        numbered.filter(is_middle_row)
        .groupBy(*groups, "group_size")
        .agg(avg(value_col).alias("median"))
    )


def _range_partition(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so that the block aggregates and the rows use the
    # same partitioning, even after an executor is lost.
    partitioned = df.orderBy(*groups, *order_by).withColumns(
        {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return checkpoint(partitioned)


def _sum_preceding_blocks(value_col: str, groups: Sequence[str]) -> Column:
    block_window = Window.partitionBy(*groups).orderBy("_block")
    preceding_sum = F.sum(value_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(preceding_sum, lit(0))


def _join_offsets(
    partitioned: DataFrame, offsets: DataFrame, groups: Sequence[str]
) -> DataFrame:
    # Without groups there is one offset per partition; each group adds at most one more.
    hinted_offsets = (
        broadcast_if_small(checkpoint(offsets)) if groups else broadcast(offsets)
    )
    return partitioned.join(hinted_offsets, [*groups, "_block"])
