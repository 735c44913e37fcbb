"""Order quantities: forecasts scaled for the asymmetric costs of overstock and stockouts.

Applies the newsvendor rule to a model's recent errors. Each month uses the multiplier that would
have minimized cost over the preceding months, which avoids look-ahead bias.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from demandloom.operators import costs
from demandloom.operators.joins import broadcast_if_small
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint

_ORDER_KEY = ["brand", "date"]


@dataclass(frozen=True)
class OrderPolicy:
    """Settings for fitting multipliers on ``window_months`` of sales ending ``lead_months`` earlier.

    A brand with fewer than ``min_pairs`` positive forecasts with known sales in that window uses
    a multiplier of 1.
    """

    window_months: int = 6
    lead_months: int = 1
    min_pairs: int = 20

    def __post_init__(self):
        if min(self.window_months, self.lead_months) < 1:
            raise ValueError(
                "Orders learn from at least one month, which lies before their own."
            )


DEFAULT_POLICY = OrderPolicy()


def plan_orders(
    forecasts_df: DataFrame, actuals_df: DataFrame, policy: OrderPolicy
) -> DataFrame:
    """Compute integer ``order_units`` for each non-null forecast, with the order and forecast costs.

    Both inputs have one row per series and month, and ``actuals_df`` has sales and unit costs. The
    resulting costs are null until the month's sales are known.
    """
    sales_df = actuals_df.select(*PANEL_KEY, "sales", "over_cost", "short_cost")
    predictions_df = forecasts_df.select(*PANEL_KEY, "predicted").dropna(
        subset="predicted"
    )
    outcomes_df = checkpoint(predictions_df.join(sales_df, PANEL_KEY, "left"))
    multipliers_df = broadcast_if_small(
        checkpoint(_compute_trailing_multipliers(outcomes_df, policy))
    )
    multiplier = when(col("pairs") >= policy.min_pairs, col("multiplier")).otherwise(
        1.0
    )
    order_units = ceil(col("predicted") * multiplier)
    return outcomes_df.join(multipliers_df, _ORDER_KEY, "left").select(
        *PANEL_KEY,
        "predicted",
        zeroifnull("pairs").alias("evidence_pairs"),
        multiplier.alias("multiplier"),
        order_units.alias("order_units"),
        "sales",
        costs.row_cost(col("predicted")).alias("forecast_cost"),
        costs.row_cost(order_units.cast("double")).alias("order_cost"),
    )


def _compute_trailing_multipliers(
    outcomes_df: DataFrame, policy: OrderPolicy
) -> DataFrame:
    """Compute all months' multipliers in one sort by exploding each pair into the windows containing it."""
    min_offset = policy.lead_months
    max_offset = policy.lead_months + policy.window_months - 1
    pairs_df = outcomes_df.filter(col("sales").isNotNull() & (col("predicted") > 0))
    exploded_df = pairs_df.withColumn(
        "ahead", explode(sequence(lit(min_offset), lit(max_offset)))
    )
    windowed_df = exploded_df.withColumn("date", add_months("date", col("ahead")))
    return costs.find_optimal_multipliers(windowed_df, _ORDER_KEY).select(
        *_ORDER_KEY, "pairs", "multiplier"
    )
