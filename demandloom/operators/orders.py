"""Aggregate order transactions into a monthly demand panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    to_date,
    trunc,
    try_divide,
)

from demandloom.functions import calendar
from demandloom.functions.arithmetic import total
from demandloom.operators.panel import date_span
from demandloom.schemas import PANEL_KEY


def build_demand_panel(
    line_items: DataFrame,
    orders: DataFrame,
    parts: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Compute units and mean price per brand, region and month, including those with no orders.

    Line items are pre-aggregated by order and brand before the join to orders, so a huge order
    causes no skew. Spark broadcasts small join sides and splits skewed part or customer keys.
    """
    brands = parts.select("p_partkey", col("p_brand").alias("brand")).dropna()
    region_names = regions.select("r_regionkey", col("r_name").alias("region")).dropna(
        subset="region"
    )
    month = trunc(to_date("o_orderdate"), "month")
    dated_orders = orders.withColumn("date", month).dropna(subset="date")
    customer_regions = customers.join(
        nations.join(region_names, col("n_regionkey") == col("r_regionkey")),
        col("c_nationkey") == col("n_nationkey"),
    )
    enriched_orders = dated_orders.join(
        customer_regions, col("o_custkey") == col("c_custkey")
    )
    order_sales = (
        line_items.filter(_is_finite("l_quantity") & _is_finite("l_extendedprice"))
        .join(brands, col("l_partkey") == col("p_partkey"))
        .groupBy("l_orderkey", "brand")
        .agg(
            count("*").alias("lines"),
            F.sum("l_quantity").alias("units"),
            F.sum("l_extendedprice").alias("revenue"),
        )
        .join(enriched_orders, col("l_orderkey") == col("o_orderkey"))
        .select(*PANEL_KEY, "lines", "units", "revenue")
    )
    return (
        order_sales.unionByName(
            _build_panel_grid(brands, region_names, dated_orders),
            allowMissingColumns=True,
        )
        .groupBy(*PANEL_KEY)
        .agg(
            total("lines").alias("line_count"),
            total("units").alias("sales"),
            try_divide(F.sum("revenue"), F.sum("units")).alias("price_avg"),
        )
        .withColumn("is_holiday_month", calendar.is_holiday_month())
    )


def _is_finite(col_name: str) -> Column:
    # Spark orders NaN above infinity, so this rules out both.
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def _build_panel_grid(
    brands: DataFrame, region_names: DataFrame, dated_orders: DataFrame
) -> DataFrame:
    """Build the brand x region x month grid by exploding the small region and month arrays."""
    span = date_span(dated_orders)
    max_offset = calendar.month_index(span["last"]) - calendar.month_index(
        span["first"]
    )
    return (
        brands.select("brand")
        .distinct()
        .withColumn(
            "region", explode(region_names.select(collect_set("region")).scalar())
        )
        .withColumn("step", explode(sequence(lit(0), max_offset)))
        .select(add_months(span["first"], col("step")).alias("date"), "brand", "region")
    )
