"""Join forecasts to actual demand and build accuracy reports from the resulting pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    grouping,
    inline,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from demandloom.functions import bins, calendar, errors, policy
from demandloom.functions.arithmetic import (
    null_as_false,
    clip_at_zero,
    share_pct,
    total,
)
from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.panel import since_start_of, filter_known_sales
from demandloom.operators.updates import get_latest_records
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint

CHAMPION = "champion"
CHALLENGER = "challenger"

# Assumed error multiplier for each successive quarter without retraining.
DECAY_FACTORS = (1.08, 1.20, 1.36, 1.55, 1.78)


def get_latest_forecasts(
    forecast_log: DataFrame, model: str | None = None
) -> DataFrame:
    """Return the latest forecast per model, series and month, with negative values clipped to 0.

    A null latest forecast stays null and retracts earlier ones. If ``model`` is given, the result
    is filtered to that model, omits the ``model`` column and is partitioned for a panel join.
    """
    forecasts = (
        forecast_log if model is None else forecast_log.filter(col("model") == model)
    )
    key_cols = ["model", *PANEL_KEY] if model is None else PANEL_KEY
    latest = get_latest_records(
        forecasts, key_cols, "forecast_id", ["predicted", "lower_95", "upper_95"]
    )
    return latest.withColumn("predicted", clip_at_zero(col("predicted")))


def join_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals on series and month, keeping rows where both values are known."""
    valid_forecasts = forecasts.filter(col("predicted").isNotNull())
    return valid_forecasts.join(filter_known_sales(actuals), PANEL_KEY)


def join_recent_actuals(forecasts: DataFrame, recent_actuals: DataFrame) -> DataFrame:
    """Join like ``join_actuals``, for actuals that cover a shorter period than the forecasts."""
    valid_forecasts = forecasts.filter(
        col("predicted").isNotNull() & since_start_of(recent_actuals)
    )
    return valid_forecasts.join(filter_known_sales(recent_actuals), PANEL_KEY)


def is_lowest(score_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Flag rows with their group's lowest non-null score. Intended for a few models per group."""
    return null_as_false(
        col(score_col) == F.min(score_col).over(Window.partitionBy(*group_cols))
    )


def score_models(pairs: DataFrame) -> DataFrame:
    """Compute each model's error metrics and scatter plot axis limit, and flag the best model."""
    max_value = F.max(greatest(col("sales").cast("double"), "predicted"))
    return (
        pairs.groupBy("model")
        .agg(
            count("*").alias("pairs"),
            *errors.error_metrics(),
            (1.05 * max_value).alias("axis_limit"),
        )
        .withColumn("is_best", is_lowest("mape"))
    )


def score_grains(pairs: DataFrame) -> DataFrame:
    """Compute each model's error metrics at every grain, and flag the best model per grain."""
    has_brand = grouping("brand") == 0
    has_region = grouping("region") == 0
    grain = (
        when(has_brand & has_region, "series")
        .when(has_region, "region")
        .when(has_brand, "brand")
        .otherwise("market")
    )
    grouping_sets = [
        ["model", "date", *grain_cols]
        for grain_cols in (SERIES_KEY, ["region"], ["brand"], [])
    ]
    totals = pairs.groupingSets(grouping_sets, "model", *PANEL_KEY).agg(
        grain.alias("grain"), *_sum_aggregates()
    )
    return (
        totals.groupBy("model", "grain")
        .agg(count("*").alias("points"), *errors.error_metrics())
        .withColumn("best_in_grain", is_lowest("mape", ["grain"]))
    )


def market_errors(pairs: DataFrame) -> DataFrame:
    """Compute each model's monthly market-level errors, and flag its worst month."""
    model_window = Window.partitionBy("model")
    error_rank = row_number().over(model_window.orderBy(desc_nulls_last("ape"), "date"))
    monthly_totals = (
        pairs.groupBy("model", "date")
        .agg(*_sum_aggregates())
        .withColumn("ape", errors.ape())
    )
    return monthly_totals.withColumns(
        {
            "market_mae": errors.mae().over(model_window),
            "market_mape": errors.mape().over(model_window),
            "is_worst": (error_rank == 1) & col("ape").isNotNull(),
        }
    )


def residual_bins(pairs: DataFrame, num_bins: int = 40) -> DataFrame:
    """Build a histogram of each model's residuals over their own range, including empty bins."""
    residual = col("residual")
    residuals = checkpoint(pairs.select("model", errors.residual().alias("residual")))
    ranges = checkpoint(
        residuals.groupBy("model").agg(
            *bins.bin_range(residual), count("*").alias("all_pairs")
        )
    )
    bin_counts = (
        residuals.join(broadcast_if_small(ranges), "model")
        .groupBy("model", bins.bin_of(residual, num_bins).alias("bin"))
        .count()
    )
    pair_count = coalesce("count", lit(0))
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
        .join(bin_counts, ["model", "bin"], "left")
        .withColumns(bins.bin_edges(num_bins))
        .select(
            "model",
            "bin",
            "bin_from",
            "bin_to",
            pair_count.alias("pairs"),
            try_divide(pair_count, col("all_pairs") * bins.bin_width(num_bins)).alias(
                "density"
            ),
        )
    )


def brand_timeline(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Union monthly brand sales from ``history`` with the sales and forecasts from ``pairs``."""
    history_totals = history.groupBy("brand", "date").agg(
        lit("history").alias("phase"), total("sales").alias("sales")
    )
    test_totals = pairs.groupBy("brand", "date").agg(
        lit("test").alias("phase"), *_sum_aggregates()
    )
    return history_totals.unionByName(test_totals, allowMissingColumns=True)


def largest_errors(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` series by absolute error, with their share of its total error.

    Spark applies the ``row_number`` limit in every task before the shuffle, so a month's full set
    of rows is never shuffled to a single partition.
    """
    residual = errors.residual().alias("residual")
    residuals = checkpoint(pairs.select(*PANEL_KEY, "sales", "predicted", residual))
    rank_window = Window.partitionBy("date").orderBy(
        F.abs("residual").desc(), *SERIES_KEY
    )
    ranked = residuals.withColumn("error_rank", row_number().over(rank_window))
    monthly_errors = residuals.groupBy("date").agg(
        F.sum(F.abs("residual")).alias("all_error")
    )
    return (
        ranked.filter(col("error_rank") <= top_n)
        .join(monthly_errors, "date")
        .select(
            "date",
            "error_rank",
            *SERIES_KEY,
            "sales",
            "predicted",
            "residual",
            share_pct(F.abs("residual"), "all_error").alias("error_share_pct"),
        )
    )


def interval_quality(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the mean half-width and coverage of 95% prediction intervals per model and brand."""
    intervals = forecasts.dropna(subset=["lower_95", "upper_95"])
    is_covered = col("sales").between(col("lower_95"), col("upper_95"))
    return (
        intervals.join(filter_known_sales(actuals), PANEL_KEY, "left")
        .groupBy("model", "brand")
        .agg(
            count("*").alias("intervals"),
            (avg(col("upper_95") - col("lower_95")) / 2).alias("mean_half_width"),
            count("sales").alias("checked"),
            count_if(is_covered).alias("covered"),
        )
        .withColumn("coverage_pct", share_pct("covered", "checked"))
    )


def in_latest_months(df: DataFrame, num_months: int) -> Column:
    """Return a predicate that selects the latest ``num_months`` distinct dates in ``df``."""
    latest_dates = df.select("date").distinct().orderBy(desc("date")).limit(num_months)
    return col("date") >= latest_dates.select(F.min("date")).scalar()


def compare_champion_challenger(
    forecast_log: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Score the champion and challenger on the same rows, per brand and overall (null brand)."""
    models = (CHAMPION, CHALLENGER)
    predictions = [
        clip_at_zero(
            max_by("predicted", when(col("model") == name, col("forecast_id")))
        ).alias(name)
        for name in models
    ]
    pivoted = (
        forecast_log.filter(col("model").isin(*models))
        .groupBy(*PANEL_KEY)
        .agg(*predictions)
        .dropna()
    )
    return (
        pivoted.join(holdout.filter(col("sales") != 0), PANEL_KEY)
        .rollup("brand")
        .agg(
            count("*").alias("holdout_rows"),
            *(errors.mape(name).alias(f"{name}_mape") for name in models),
        )
        .filter(col("holdout_rows") > 0)
        .withColumn("promote", col("challenger_mape") < col("champion_mape"))
    )


def quarterly_health(pairs: DataFrame, scenario_year: int) -> DataFrame:
    """Return quarterly MAPE and status, plus a decay scenario starting in Q1 of ``scenario_year``."""
    quarterly_mape = (
        pairs.groupBy(calendar.quarter_label().alias("quarter_label"))
        .agg(errors.mape().alias("mape"))
        .dropna()
    )
    is_last = lead("quarter_label").over(Window.orderBy("quarter_label")).isNull()
    actual_row = struct("quarter_label", lit("actual").alias("kind"), "mape")
    scenario_rows = [
        struct(
            lit(f"{scenario_year + step // 4}Q{step % 4 + 1}").alias("quarter_label"),
            lit("scenario").alias("kind"),
            (col("mape") * factor).alias("mape"),
        )
        for step, factor in enumerate(DECAY_FACTORS)
    ]
    quarters = when(is_last, array(actual_row, *scenario_rows)).otherwise(
        array(actual_row)
    )
    return (
        quarterly_mape.select(quarters.alias("quarters"))
        .select(inline("quarters"))
        .withColumn("status", policy.health_status(col("mape")))
    )


def series_health(pairs: DataFrame) -> DataFrame:
    """Return each series' MAPE with the status and review frequency assigned by the policy."""
    policy_cols = {
        name: policy.policy_for(col("mape"), name)
        for name in ("status", "review_frequency")
    }
    return (
        pairs.groupBy(*SERIES_KEY)
        .agg(count("*").alias("pairs"), errors.mape().alias("mape"))
        .withColumns(policy_cols)
    )


def quality_shift(
    forecasts: DataFrame, reference: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute each model's bias, spread and error metrics on both datasets, and its MAPE change."""
    actuals = reference.withColumn("side", lit("reference")).unionByName(
        current.withColumn("side", lit("current"))
    )
    metrics = (
        join_actuals(forecasts, actuals)
        .groupBy("model", "side")
        .agg(
            count("*").alias("pairs"),
            avg(errors.residual()).alias("mean_error"),
            stddev_samp(errors.residual()).alias("error_std"),
            *errors.error_metrics(),
        )
    )
    is_current = col("side") == "current"
    reference_mape = F.max(when(~is_current, col("mape"))).over(
        Window.partitionBy("model")
    )
    return metrics.withColumn(
        "mape_change", when(is_current, col("mape") - reference_mape)
    )


def compare_on_market(pairs: DataFrame, market: DataFrame) -> DataFrame:
    """Sum each model's predictions by month and score them against the sales they cover."""
    monthly_totals = pairs.groupBy("model", "date").agg(*_sum_aggregates())
    model_window = Window.partitionBy("model")
    return (
        monthly_totals.join(
            market.select("date", col("sales").alias("market_sales")), "date"
        )
        .select(
            "model",
            "date",
            "market_sales",
            col("sales").alias("covered_sales"),
            "predicted",
            errors.ape().alias("ape"),
            errors.mae().over(model_window).alias("market_mae"),
            errors.mape().over(model_window).alias("market_mape"),
        )
        .withColumn("is_best", is_lowest("market_mape"))
    )


def value_added(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compare a model with seasonal naive and linear trend baselines, per brand and overall.

    All three methods are scored on the same rows: those for which every method has a prediction.
    """
    month_index = calendar.month_index()
    prior_months = calendar.monthly_window(SERIES_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slope = regr_slope("sales", month_index).over(prior_months)
    trend = avg("sales").over(prior_months) + slope * (
        month_index - avg(month_index).over(prior_months)
    )
    baselines = {
        "last_year": calendar.lag_months("sales", 12, SERIES_KEY),
        "trend_line": trend,
    }
    champion_forecasts = forecasts.select(*PANEL_KEY, col("predicted").alias(CHAMPION))
    joined = (
        filter_known_sales(history)
        .withColumns(baselines)
        .join(champion_forecasts, PANEL_KEY)
        .dropna()
    )
    pairs = joined.unpivot(
        ["brand", "sales"], [CHAMPION, *baselines], "method", "predicted"
    )
    scores = (
        pairs.withColumn("predicted", clip_at_zero(col("predicted")))
        .groupingSets([["method", "brand"], ["method"]], "method", "brand")
        .agg(
            count("*").alias("pairs"),
            F.sum(clip_at_zero(-errors.residual())).alias("over_units"),
            F.sum(clip_at_zero(errors.residual())).alias("short_units"),
            errors.mape().alias("mape"),
        )
    )
    champion_mape = F.max(when(col("method") == CHAMPION, col("mape")))
    gain = col("mape") - champion_mape.over(Window.partitionBy("brand"))
    return scores.withColumn("gain_points", gain)


def _sum_aggregates() -> list[Column]:
    return [F.sum("sales").alias("sales"), F.sum("predicted").alias("predicted")]
