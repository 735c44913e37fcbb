"""The multiplicative demand model: base x trend x season x promotion x holiday."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expm1,
    ln,
    try_divide,
    try_element_at,
    year,
)

from demandloom.kernels.regression import solve_growth_and_uplift
from demandloom.operators.joins import broadcast_if_small
from demandloom.schemas import PANEL_KEY, SERIES_KEY

# Planning assumptions: annual growth since the base year, and the promotion and holiday uplifts.
BASE_YEAR = 2018
YEARLY_TREND = 0.02
PROMOTION_UPLIFT = 0.15
HOLIDAY_UPLIFT = 0.12

MIN_ROWS_PER_BRAND = 60


def trend_factor(years_elapsed: Column) -> Column:
    """Return the assumed market size relative to the base year."""
    return 1 + YEARLY_TREND * years_elapsed


def adjust_demand(panel: DataFrame, brands: DataFrame, regions: DataFrame) -> DataFrame:
    """Divide sales by the assumed demand factors and compare the result with the planned base."""
    factor = (
        trend_factor(year("date") - BASE_YEAR)
        * try_element_at("season_factors", F.month("date"))
        * (1 + PROMOTION_UPLIFT * col("promotion"))
        * (1 + HOLIDAY_UPLIFT * col("is_holiday_month"))
    )
    adjusted_sales = try_divide("sales", factor)
    planned_base = col("base_units") * col("demand_factor")
    return (
        panel.join(broadcast_if_small(regions), "region", "left")
        .join(broadcast_if_small(brands), "brand", "left")
        .select(
            *PANEL_KEY,
            "sales",
            factor.alias("factor"),
            adjusted_sales.alias("adjusted_sales"),
            planned_base.alias("planned_base"),
            try_divide(adjusted_sales, planned_base).alias("vs_plan"),
        )
    )


def estimate_factors(panel: DataFrame) -> DataFrame:
    """Estimate each brand's promotion uplift and annual growth by least squares on log sales.

    The model has region and calendar-month fixed effects. Demeaning each series absorbs any number
    of region effects (Frisch-Waugh-Lovell). The demeaned data is aggregated to twelve rows of
    cross products per brand, and only those are passed to the Python solver.
    """
    variables = {
        **{
            f"in_month_{month}": (col("month") == month).cast("int")
            for month in range(1, 13)
        },
        "year": year("date"),
        "promotion": col("promotion"),
        "log_sales": ln("sales"),
    }
    series_window = Window.partitionBy(*SERIES_KEY)
    demeaned_df = (
        panel.where((col("sales") > 0) & col("promotion").isin(0, 1))
        .withColumn("month", F.month("date"))
        .withColumns(variables)
        .select(
            "brand",
            "month",
            (col("date") == F.min("date").over(series_window)).alias("opens_series"),
            *(
                (col(name) - avg(name).over(series_window)).alias(name)
                for name in variables
            ),
        )
    )
    cross_products = [
        F.sum(col(left) * col(right))
        for left in ("year", "promotion")
        for right in ("year", "promotion", "log_sales")
    ]
    monthly_df = demeaned_df.groupBy("brand", "month").agg(
        count("*").alias("row_count"),
        count_if("opens_series").alias("regions"),
        array(*(F.sum(name) for name in variables)).alias("sums"),
        array(*cross_products).alias("products"),
    )
    estimates_df = monthly_df.groupBy("brand").applyInPandas(
        solve_growth_and_uplift,
        "brand string, row_count bigint, regions bigint, growth double, uplift double",
    )
    return estimates_df.where(col("row_count") >= MIN_ROWS_PER_BRAND).select(
        "brand",
        "row_count",
        "regions",
        (100 * expm1("uplift")).alias("promo_uplift_pct"),
        (100 * expm1("growth")).alias("annual_growth_pct"),
    )
