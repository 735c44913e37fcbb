"""Inventory forecasting jobs that minimise cost rather than forecast error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from demandloom.functions.arithmetic import clip_at_zero
from demandloom.operators import (
    accuracy,
    cost_regression,
    costs,
    features,
    stock_orders,
)
from demandloom.operators.change_points import merge_panels
from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.panel import since_start_of, filter_known_sales
from demandloom.operators.splits import DEFAULT_SPLIT, YearSplit
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint, run_concurrently
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace

COST_INPUTS = [
    "lag_1",
    "lag_3",
    "lag_12",
    "rolling_mean_3",
    "rolling_mean_6",
    "promotion",
    "is_holiday_month",
]
_SEASON_KEY = ["brand", "is_holiday_month"]


def cost_aware_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit and evaluate a linear model per brand that minimises overstock and stockout costs.

    Writes the coefficients to ``cost_coefficients`` and the test-year forecasts to
    ``cost_aware_forecasts``. For rows that also have a champion forecast, ``test_cost`` is reported
    alongside the champion's cost, both as issued and with its cost-minimising uplift. The uplift
    is fitted in-sample on the same months, so it is a strong baseline.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    history = tables.history("sales", "price_avg", "promotion", "is_holiday_month")
    lagged = history.withColumns(features.lag_columns(std_spans=())).fillna(
        {"promotion": 0}
    )
    with_costs = checkpoint(
        costs.with_unit_costs(lagged, history, tables.raw("brand_catalog"))
    )
    features_df = with_costs.dropna(subset=COST_INPUTS)
    train_df = filter_known_sales(features_df).filter(split.before_test())

    def fit_coefficients() -> DataFrame:
        fitted = cost_regression.fit_cost_regression(train_df, "brand", COST_INPUTS)
        return workspace.table("cost_coefficients").replace(fitted).read()

    steps = {
        "fit": fit_coefficients,
        "rivals": lambda: _build_live_forecasts(tables.raw("forecast_log"), with_costs),
    }
    coefficients, baselines = run_concurrently(spark, steps).values()
    brand_coefs = broadcast_if_small(coefficients)
    forecast = cost_regression.linear_forecast(COST_INPUTS)
    test_df = features_df.filter(split.in_test()).join(brand_coefs, "brand")
    forecasts = test_df.select(*PANEL_KEY, clip_at_zero(forecast).alias("predicted"))
    saved_forecasts = workspace.table("cost_aware_forecasts").replace(forecasts).read()

    train_costs = (
        train_df.join(brand_coefs, "brand")
        .groupBy("brand")
        .agg(_cost("train", forecast))
    )
    forecast_columns = {
        "test": "predicted",
        "champion": "champion",
        "uplift": "uplifted",
    }
    test_costs = (
        saved_forecasts.join(baselines, PANEL_KEY)
        .groupBy("brand")
        .agg(
            count("*").alias("test_rows"),
            *(_cost(name, col(column)) for name, column in forecast_columns.items()),
        )
    )
    return (
        coefficients.join(train_costs, "brand")
        .join(test_costs, "brand", "left")
        .fillna(0)
    )


def plan_stock_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str = accuracy.CHAMPION,
    policy: stock_orders.OrderPolicy = stock_orders.DEFAULT_POLICY,
) -> DataFrame:
    """Convert a model's latest forecasts to order quantities and write them to ``stock_orders``.

    Each brand's multiplier is refitted for every month using only prior months. Rows with null
    sales are the orders to place; the rest backtest the policy's savings. Missing prices are
    imputed with the brand's mean price before the first forecast.
    """
    tables = Tables(spark, data_dir)
    forecast_log = tables.raw("forecast_log")
    history = tables.raw("monthly_demand")
    actuals = merge_panels(history, tables.raw("recent_demand"), "price_avg")
    prior_prices = tables.history("price_avg").filter(~since_start_of(forecast_log))
    with_costs = costs.with_unit_costs(
        actuals.filter(since_start_of(forecast_log)),
        prior_prices,
        tables.raw("brand_catalog"),
    )
    orders = stock_orders.plan_orders(
        accuracy.get_latest_forecasts(forecast_log, model), with_costs, policy
    )
    return Workspace(spark, output_dir).table("stock_orders").replace(orders).read()


def _build_live_forecasts(forecast_log: DataFrame, with_costs: DataFrame) -> DataFrame:
    """Join champion forecasts to actuals and costs; add ``uplifted`` using each season's optimal multiplier."""
    forecasts = accuracy.get_latest_forecasts(forecast_log, accuracy.CHAMPION)
    with_actuals = checkpoint(
        accuracy.join_actuals(
            forecasts, with_costs.filter(since_start_of(forecast_log))
        )
    )
    multipliers = checkpoint(costs.find_optimal_multipliers(with_actuals, _SEASON_KEY))
    return with_actuals.join(broadcast_if_small(multipliers), _SEASON_KEY).select(
        *PANEL_KEY,
        "sales",
        "over_cost",
        "short_cost",
        col("predicted").alias("champion"),
        (col("predicted") * col("multiplier")).alias("uplifted"),
    )


def _cost(name: str, forecast: Column) -> Column:
    return costs.total_cost(forecast).alias(f"{name}_cost")
