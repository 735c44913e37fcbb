"""Weekly month-close and revision runs, and their health verdicts for the live model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    expr,
    greatest,
    last_day,
    lead,
    max_by,
    next_day,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from demandloom.functions import errors, policy
from demandloom.functions.arithmetic import null_as_false
from demandloom.operators.updates import latest_value_aggregates
from demandloom.schemas import PANEL_KEY

# Runs start on Mondays at RUN_HOUR. A month closes at the start of CLOSING_DAY of the next month.
RUN_HOUR = 8
CLOSING_DAY = 8

RUN_KEY = ["date", "run_date"]
VERDICT_COLUMNS = ["revision", "updates", "pairs", "mape", "mape_action"]

_ROUNDING_TOLERANCE = 1e-9


def due_run_date() -> Column:
    """Return the date of the first Monday run after both an update's arrival and month close."""
    # Shift day boundaries to RUN_HOUR, so the midnight closing cutoff falls on the previous day.
    arrival_date = expr(f"received_at - INTERVAL {RUN_HOUR} HOURS").cast("date")
    cutoff_date = date_add(last_day("date"), CLOSING_DAY - 1)
    return next_day(greatest(arrival_date, cutoff_date), "Mon")


def compute_verdicts(due_updates: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute one verdict per month and run with updates due, using all updates up to that run.

    ``due_updates`` must have a ``run_date`` and may contain duplicates. A sales value is valid from
    its run until the next run for its series. Errors are pre-aggregated per validity interval, so
    rows are read once regardless of the revision count and superseded errors are never subtracted.
    """
    run_window = Window.partitionBy(*PANEL_KEY).orderBy("run_date")
    sales_versions = (
        due_updates.dropDuplicates(["update_id"])
        .groupBy(*PANEL_KEY, "run_date")
        .agg(
            count("*").alias("updates"),
            *latest_value_aggregates("update_id", ["sales"]),
        )
        .withColumn("until", lead("run_date").over(run_window))
        .withColumn("sales", max_by("sales", "update_id").over(run_window))
    )
    interval_errors = (
        sales_versions.join(forecasts, PANEL_KEY, "left")
        .groupBy("date", col("run_date").alias("since"), "until")
        .agg(
            F.sum("updates").alias("updates"),
            count(errors.residual()).alias("pairs"),
            F.sum(errors.ape()).alias("ape_sum"),
            count(errors.ape()).alias("ape_count"),
        )
    )
    all_run_dates = sort_array(collect_set("since").over(Window.partitionBy("date")))
    run_date = col("run_date")
    return (
        interval_errors.withColumn("runs", all_run_dates)
        .select("*", posexplode("runs").alias("revision", "run_date"))
        .filter((run_date >= col("since")) & ~null_as_false(run_date >= col("until")))
        .groupBy(*RUN_KEY, "revision")
        .agg(
            F.sum(when(run_date == col("since"), col("updates"))).alias("updates"),
            F.sum("pairs").alias("pairs"),
            try_divide(F.sum("ape_sum"), F.sum("ape_count")).alias("mape"),
        )
        .withColumn("mape_action", policy.health_status(col("mape")))
    )


def diff_against_published(verdicts: DataFrame, published: DataFrame) -> DataFrame:
    """Return the verdicts that are new or differ from the published ones beyond rounding error.

    Each row gets its run's next 0-based ``edition`` and the verdict it supersedes as ``previous``.
    """
    previous_verdicts = published.select(
        *RUN_KEY, "edition", struct(*VERDICT_COLUMNS).alias("previous")
    )
    mape, previous = col("mape"), col("previous")
    exact_cols = [name for name in VERDICT_COLUMNS if name != "mape"]
    exact_cols_match = struct(*exact_cols).eqNullSafe(previous.dropFields("mape"))
    mape_changed = null_as_false(
        F.abs(mape - previous["mape"]) > _ROUNDING_TOLERANCE * mape
    )
    changed = verdicts.join(previous_verdicts, RUN_KEY, "left").filter(
        ~exact_cols_match | mape_changed
    )
    return changed.withColumn("edition", zeroifnull(col("edition") + 1))
