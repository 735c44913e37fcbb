"""Compute summary metrics for many saved dashboard filters in one batch.

The panel is pre-aggregated into cells of additive measures, one per series and year. Filters that
list regions join only to those regions' cells. The others join to a brand-level rollup of the
cells, so no filter is ever cross-joined with the whole panel.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    try_divide,
    when,
    year,
)

from demandloom.functions.arithmetic import (
    growth_pct,
    null_as_false,
    argmax_name,
    share_pct,
)
from demandloom.operators.joins import salted_join
from demandloom.operators.panel import filter_known_sales
from demandloom.session import checkpoint

_MONTHS = range(1, 13)
_SLICE_CONDITIONS = {
    "all": "true",
    "promoted": "promotion = 1",
    "ordinary": "promotion = 0",
    **{f"month_{month}": f"month = {month}" for month in _MONTHS},
}
_MEASURES = [
    f"{name}_{measure}" for name in _SLICE_CONDITIONS for measure in ("sales", "rows")
]


def compute_filter_metrics(filters: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute row count, total sales, top brand, peak month and promotion uplift per filter.

    Filters that match no rows are omitted.
    """
    brand_totals = (
        _select_matching_cells(filters, panel)
        .groupBy("filter_id", "brand")
        .agg(*_sum_measures())
    )
    totals = brand_totals.groupBy("filter_id").agg(
        argmax_name(col("brand"), col("all_sales")).alias("top_brand"),
        F.max("all_sales").alias("top_sales"),
        *_sum_measures(),
    )
    month_means = array(*(_mean_sales(f"month_{month}") for month in _MONTHS))
    return totals.select(
        "filter_id",
        col("all_rows").alias("row_count"),
        col("all_sales").alias("total_sales"),
        "top_brand",
        share_pct("top_sales", "all_sales").alias("top_share_pct"),
        array_position(month_means, array_max(month_means))
        .cast("int")
        .alias("peak_month"),
        growth_pct(_mean_sales("promoted"), _mean_sales("ordinary")).alias(
            "promo_uplift_pct"
        ),
    )


def _select_matching_cells(filters: DataFrame, panel: DataFrame) -> DataFrame:
    dated_sales = filter_known_sales(panel).withColumns(
        {"year": year("date"), "month": F.month("date")}
    )
    cells = checkpoint(
        _aggregate_measures(dated_sales.groupBy("region", "brand", "year"))
    )
    brand_cells = cells.groupBy("brand", "year").agg(*_sum_measures())

    region_filters = filters.withColumn(
        "region", explode(array_distinct("regions"))
    ).drop("regions")
    region_matches = salted_join(region_filters, cells, ["region"], "filter_id").filter(
        col("brands").isNull() | array_contains("brands", col("brand"))
    )

    all_brands = cells.select(collect_set("brand")).scalar()
    brand_filters = filters.filter(col("regions").isNull()).withColumn(
        "brand", explode(coalesce(array_distinct("brands"), all_brands))
    )
    brand_matches = salted_join(brand_filters, brand_cells, ["brand"], "filter_id")

    outside_year_range = (col("year") < col("year_from")) | (
        col("year") > col("year_to")
    )
    return region_matches.unionByName(brand_matches, allowMissingColumns=True).filter(
        ~null_as_false(outside_year_range)
    )


def _aggregate_measures(grouped: GroupedData) -> DataFrame:
    measures = []
    for name, condition in _SLICE_CONDITIONS.items():
        sales = when(expr(condition), col("sales"))
        measures += [
            F.sum(sales).alias(f"{name}_sales"),
            count(sales).alias(f"{name}_rows"),
        ]
    return grouped.agg(*measures)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _mean_sales(slice_name: str) -> Column:
    return try_divide(f"{slice_name}_sales", f"{slice_name}_rows")
