"""Pair forecasts with actuals, either of which may arrive first or be revised later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from demandloom.functions import errors
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.operators.updates import latest_value_aggregates, filter_valid_keys
from demandloom.schemas import PANEL_KEY

PAIRING_INPUT_COLUMNS = [
    "model",
    *PANEL_KEY,
    "forecast_id",
    "update_id",
    "sales",
    "predicted",
]
PAIRS_SCHEMA = (
    "model string, date date, brand string, region string, state string, forecast_id bigint, "
    "update_id bigint, sales bigint, predicted double, residual double, ape double"
)


def union_forecasts_and_updates(
    forecast_log: DataFrame, updates: DataFrame
) -> DataFrame:
    """Union forecasts and valid updates (batch or streaming), with nulls for missing columns."""
    predicted = clip_at_zero(col("predicted")).alias("predicted")
    forecasts = forecast_log.select("model", *PANEL_KEY, "forecast_id", predicted)
    actuals = filter_valid_keys(updates).select(*PANEL_KEY, "update_id", "sales")
    return forecasts.unionByName(actuals, allowMissingColumns=True).select(
        *PAIRING_INPUT_COLUMNS
    )


def pair_up(halves: DataFrame) -> DataFrame:
    """Return the full outer join of each model's latest forecast with that month's latest actual.

    ``halves`` holds forecast and update rows. Earlier output can be passed back in with new rows
    and gives the same result as a single batch, so order and duplicates do not matter. Versions are
    deduplicated before the shuffle, leaving one row per model in each series-month window.
    """
    latest = halves.groupBy("model", *PANEL_KEY).agg(
        *latest_value_aggregates("forecast_id", ["predicted"]),
        *latest_value_aggregates("update_id", ["sales"]),
    )
    month_window = Window.partitionBy(*PANEL_KEY)
    with_actuals = latest.withColumns(
        {
            "sales": max_by("sales", "update_id").over(month_window),
            "update_id": F.max("update_id").over(month_window),
            "is_forecast": count("forecast_id").over(month_window) > 0,
        }
    )
    state = (
        when(col("forecast_id").isNull(), "awaiting_forecast")
        .when(col("update_id").isNull(), "awaiting_actual")
        .otherwise("paired")
    )
    return with_actuals.filter(
        col("forecast_id").isNotNull() | ~col("is_forecast")
    ).select(
        "model",
        *PANEL_KEY,
        state.alias("state"),
        "forecast_id",
        "update_id",
        "sales",
        "predicted",
        errors.residual().alias("residual"),
        errors.ape().alias("ape"),
    )
