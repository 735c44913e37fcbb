"""Evaluate the accuracy of issued forecasts and the cost of their errors.

All jobs evaluate a model on its latest forecast per series and month, with negatives clipped to 0.
Jobs that take ``trained_dir`` can instead evaluate the test-year predictions that training wrote
to that workspace, where the champion is ``trees_a``. In that case no forecast log is required.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.functions import errors, policy
from demandloom.literals import create_local_df
from demandloom.operators import accuracy, costs, leaderboard, sketches
from demandloom.operators.accuracy import CHAMPION
from demandloom.operators.panel import since_start_of
from demandloom.operators.splits import DEFAULT_SPLIT, YearSplit
from demandloom.operators.trees import LIVE_MODEL
from demandloom.plans.training import TEST_PREDICTIONS
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint
from demandloom.sources.tables import Tables, read_metrics_folder
from demandloom.sources.workspace import Workspace


def forecast_residuals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join forecasts to actual demand and write them with their errors to ``residuals``."""
    residuals_df = _load_forecast_pairs(Tables(spark, data_dir)).select(
        "model",
        *PANEL_KEY,
        "forecast_id",
        "sales",
        "predicted",
        errors.residual().alias("residual"),
        errors.ape().alias("ape"),
    )
    return Workspace(spark, output_dir).table("residuals").replace(residuals_df).read()


def model_accuracy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each deployed model with MAE, RMSE and MAPE, flag the best and publish the scores."""
    scores_df = checkpoint(
        accuracy.score_models(_load_forecast_pairs(Tables(spark, data_dir)))
    )
    metrics_store = Workspace(spark, output_dir).documents("deployed_metrics")
    metrics_store.publish(leaderboard.metrics_document(scores_df))
    return scores_df


def accuracy_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics at the series, region, brand and market grains."""
    return accuracy.score_grains(_load_forecast_pairs(Tables(spark, data_dir)))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the champion's accuracy gain over seasonal naive and linear trend baselines."""
    tables = Tables(spark, data_dir)
    forecasts_df = accuracy.get_latest_forecasts(tables.raw("forecast_log"), CHAMPION)
    return accuracy.value_added(forecasts_df, tables.history("sales"))


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 40
) -> DataFrame:
    """Compute a histogram of each model's residuals to reveal bias and skew."""
    return accuracy.residual_bins(_load_forecast_pairs(Tables(spark, data_dir)), bins)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentage error quantiles per model and month, exposing tails that a mean hides."""
    return sketches.error_quantiles(_load_forecast_pairs(Tables(spark, data_dir)))


def market_forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    split: YearSplit = DEFAULT_SPLIT,
    trained_dir: str | None = None,
) -> DataFrame:
    """Aggregate each model's test-year forecasts to market level and flag its worst month."""
    return accuracy.market_errors(
        _load_test_pairs(Tables(spark, data_dir), split, trained_dir)
    )


def brand_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    split: YearSplit = DEFAULT_SPLIT,
    model: str = CHAMPION,
    trained_dir: str | None = None,
) -> DataFrame:
    """Return each brand's monthly history, followed by test-year actual and predicted demand."""
    tables = Tables(spark, data_dir)
    history_df = tables.history("sales").filter(split.before_test())
    return accuracy.brand_timeline(
        history_df, _load_test_pairs(tables, split, trained_dir, model)
    )


def top_error_series(
    spark: SparkSession, data_dir: str, *, count: int = 10, model: str = CHAMPION
) -> DataFrame:
    """Return the series that contribute most to the model's error in each month."""
    return accuracy.largest_errors(
        _load_forecast_pairs(Tables(spark, data_dir), model), count
    )


def interval_width_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width and empirical coverage of the issued 95% prediction intervals."""
    tables = Tables(spark, data_dir)
    forecasts_df = accuracy.get_latest_forecasts(tables.raw("forecast_log"))
    return accuracy.interval_quality(
        forecasts_df, _load_forecast_period_actuals(tables)
    )


def quarterly_health_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    split: YearSplit = DEFAULT_SPLIT,
    model: str = CHAMPION,
    trained_dir: str | None = None,
) -> DataFrame:
    """Compute quarterly error and project when it would exceed the thresholds without retraining."""
    pairs_df = _load_test_pairs(Tables(spark, data_dir), split, trained_dir, model)
    return accuracy.quarterly_health(pairs_df, scenario_year=split.test_year + 1)


def champion_challenger(
    spark: SparkSession, data_dir: str, *, months: int = 3
) -> DataFrame:
    """Compare the challenger with the champion over the latest months, overall and per brand."""
    tables = Tables(spark, data_dir)
    in_holdout = accuracy.in_latest_months(tables.raw("recent_demand"), months)
    return accuracy.compare_champion_challenger(
        tables.raw("forecast_log").filter(in_holdout),
        tables.recent("sales").filter(in_holdout),
    )


def series_retrain_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str = CHAMPION,
) -> DataFrame:
    """Classify each series as keep, watch or retrain by recent error, and write the policy table."""
    tables = Tables(spark, data_dir)
    policy_df = create_local_df(spark, policy.POLICY, policy.POLICY_SCHEMA)
    Workspace(spark, output_dir).table("retraining_policy").replace(policy_df)
    forecasts_df = accuracy.get_latest_forecasts(tables.raw("forecast_log"), model)
    return accuracy.series_health(
        accuracy.join_recent_actuals(forecasts_df, tables.recent("sales"))
    )


def regression_quality_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's bias, spread and error between the current and reference periods."""
    tables = Tables(spark, data_dir)
    forecasts_df = accuracy.get_latest_forecasts(tables.raw("forecast_log"))
    return accuracy.quality_shift(
        forecasts_df, _load_forecast_period_actuals(tables), tables.recent("sales")
    )


def forecast_error_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overstock financing cost and margin lost to stockouts, per model and brand."""
    return costs.error_costs(_load_pairs_with_costs(Tables(spark, data_dir)))


def cost_minimizing_uplift(
    spark: SparkSession, data_dir: str, *, model: str = CHAMPION
) -> DataFrame:
    """Find each brand's cost-minimizing forecast multiplier for holiday and non-holiday months."""
    pairs_df = _load_pairs_with_costs(Tables(spark, data_dir), model)
    return costs.find_optimal_multipliers(pairs_df, ["brand", "is_holiday_month"])


def compare_saved_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Compare the models of each past training run, flagging the best and adding health status.

    Metrics are read from the ``metric_files`` table, or from the documents in ``metrics_dir``, such
    as a workspace's ``metrics`` folder. Unreadable files are reported in ``unreadable_metric_files``.
    """
    tables = Tables(spark, data_dir)
    files_df = (
        read_metrics_folder(spark, metrics_dir)
        if metrics_dir
        else tables.raw("metric_files")
    )
    unreadable_table = Workspace(spark, output_dir).table("unreadable_metric_files")
    unreadable_table.replace(leaderboard.unreadable_metric_files(files_df))
    return leaderboard.compare_runs(files_df)


def run_comparison_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past training run's best model and its comparison table as printable text."""
    ranked_df = leaderboard.compare_runs(Tables(spark, data_dir).raw("metric_files"))
    return leaderboard.comparison_tables(ranked_df, "entry_no", ["run_id"])


def _load_forecast_pairs(
    tables: Tables, model: str | None = None, *values: str
) -> DataFrame:
    forecasts_df = accuracy.get_latest_forecasts(tables.raw("forecast_log"), model)
    return accuracy.join_actuals(
        forecasts_df, _load_forecast_period_actuals(tables, *values)
    )


def _load_forecast_period_actuals(tables: Tables, *values: str) -> DataFrame:
    # Forecasts cover only the end of the history, so filter out earlier rows before the shuffle.
    return tables.history("sales", *values).filter(
        since_start_of(tables.raw("forecast_log"))
    )


def _load_test_pairs(
    tables: Tables, split: YearSplit, trained_dir: str | None, model: str | None = None
) -> DataFrame:
    if trained_dir is None:
        return _load_forecast_pairs(tables, model).filter(split.in_test())
    predictions_table = Workspace(tables.spark, trained_dir).table(TEST_PREDICTIONS)
    pairs_df = predictions_table.read().filter(split.in_test())
    model_name = LIVE_MODEL if model == CHAMPION else model
    return (
        pairs_df if model_name is None else pairs_df.filter(col("model") == model_name)
    )


def _load_pairs_with_costs(tables: Tables, model: str | None = None) -> DataFrame:
    pairs_df = _load_forecast_pairs(tables, model, "price_avg", "is_holiday_month")
    return costs.with_unit_costs(
        pairs_df, tables.history("price_avg"), tables.raw("brand_catalog")
    )
