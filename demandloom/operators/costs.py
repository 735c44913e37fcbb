"""Forecast error costs: financing for overstock and lost margin for stockouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from demandloom.functions import errors
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.ordering import running_totals
from demandloom.session import checkpoint

# Financing cost per unsold unit as a fraction of its price, and the fallback unit margin.
FINANCING_RATE = 0.015
DEFAULT_MARGIN = 40_000

# Slopes within this relative tolerance count as zero, so rounding errors cannot hide a tie.
_FLAT_SLOPE_TOLERANCE = 1e-11


def with_unit_costs(df: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``over_cost`` and ``short_cost``, the per-unit overstock and stockout costs.

    Rows without a price fall back to their brand's mean price in ``history``.
    """
    prices = history.groupBy("brand").agg(avg("price_avg").alias("brand_price"))
    brands = checkpoint(
        prices.join(catalog.select("brand", "unit_margin"), "brand", "full")
    )
    price = coalesce("price_avg", "brand_price", lit(0.0))
    margin = coalesce("unit_margin", lit(DEFAULT_MARGIN))
    return df.join(broadcast_if_small(brands), "brand", "left").select(
        *df.columns,
        clip_at_zero(FINANCING_RATE * price).alias("over_cost"),
        clip_at_zero(margin).alias("short_cost"),
    )


def error_costs(costs_df: DataFrame) -> DataFrame:
    """Sum overstock and stockout units and costs per model and brand, without netting them."""
    excess = clip_at_zero(-errors.residual())
    shortfall = clip_at_zero(errors.residual())
    return (
        costs_df.groupBy("model", "brand")
        .agg(
            F.sum(excess).alias("over_units"),
            F.sum(shortfall).alias("short_units"),
            F.sum(excess * col("over_cost")).alias("overstock_cost"),
            F.sum(shortfall * col("short_cost")).alias("stockout_cost"),
        )
        .withColumn("total_cost", col("overstock_cost") + col("stockout_cost"))
    )


def find_optimal_multipliers(costs_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Find the smallest forecast multiplier that minimises each group's total cost.

    Cost is convex and piecewise linear in the multiplier, with a breakpoint (``kink``) wherever a
    scaled forecast equals its sales. The slope starts at minus the total stockout weight, and each
    breakpoint adds that row's stockout and overstock weight. The optimum is the first breakpoint
    with a non-negative slope: an exact weighted quantile, found with running totals, not a search.
    """
    sales = col("sales")
    predicted = col("predicted")
    pairs = checkpoint(
        costs_df.select(*group_cols, sales, predicted, "over_cost", "short_cost")
    )
    sales_ratio = greatest(try_divide(sales, predicted), lit(0.0))
    breakpoints = pairs.groupBy(*group_cols, sales_ratio.alias("kink")).agg(
        F.sum(predicted * col("short_cost")).alias("descent"),
        F.sum(predicted * (col("short_cost") + col("over_cost"))).alias("rise"),
    )
    stockout_weight = col("descent_total")
    multipliers = (
        running_totals(breakpoints, ["kink"], ["descent", "rise"], group_cols)
        .filter(col("rise_so_far") >= stockout_weight * (1 - _FLAT_SLOPE_TOLERANCE))
        .groupBy(*group_cols)
        .agg(
            F.min(when(stockout_weight > 0, col("kink")).otherwise(0.0)).alias(
                "multiplier"
            )
        )
    )
    cost_before = total_cost(predicted)
    cost_after = total_cost(col("multiplier") * predicted)
    return (
        pairs.join(broadcast_if_small(checkpoint(multipliers)), group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("pairs"),
            F.max("multiplier").alias("multiplier"),
            cost_before.alias("cost_before"),
            least(cost_before, cost_after).alias("cost_after"),
        )
    )


def row_cost(forecast: Column) -> Column:
    """Return a forecast's overstock or stockout cost, or null if ``sales`` is null."""
    excess = forecast - col("sales")
    return greatest(excess * col("over_cost"), -excess * col("short_cost"))


def total_cost(forecast: Column) -> Column:
    """Return an aggregate expression that sums a forecast's ``row_cost``."""
    return F.sum(row_cost(forecast))
