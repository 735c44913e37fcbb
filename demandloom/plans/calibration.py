"""Prediction intervals for tree forecasts, calibrated on backtest errors."""

from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from demandloom.literals import create_local_df
from demandloom.operators import conformal, encoding, features, splits, trees
from demandloom.operators.conformal import Calibration
from demandloom.operators.panel import filter_known_sales
from demandloom.operators.splits import DEFAULT_SPLIT, YearSplit
from demandloom.operators.trees import TreeModel, TreeSettings
from demandloom.plans.forecasting import check_horizon
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import SHUFFLE_CLEANUP_SETTINGS, run_concurrently, settings_of
from demandloom.sources import files
from demandloom.sources.issued import issue
from demandloom.sources.models import ModelStore, read_dictionaries
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace

# The first model is evaluated on the test year; the planning model is also trained on that year.
BOUNDED_MODEL = "trees_bounded"
PLANNING_MODEL = "trees_bounded_full"

# Each cutoff needs its own fit, so use fewer rounds and a higher learning rate than the two
# standard models.
CALIBRATION_SETTINGS = TreeSettings(rounds=60, learning_rate=0.1, min_leaf_rows=5)

# Approximate row limit across concurrent fits, since each keeps its rows on disk until it ends.
_MAX_CONCURRENT_FIT_ROWS = 10_000_000

_HORIZON = 12
_ERRORS_SCHEMA = (
    "cut_date date, horizon int, date date, brand string, region string, sales bigint, "
    "predicted double, scale double, error double, score double"
)


def calibrate_tree_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    settings: TreeSettings = CALIBRATION_SETTINGS,
    cuts: int = splits.NUM_FOLDS,
    use_saved: bool = False,
) -> DataFrame:
    """Forecast the test year of every active series with trees, adding 95% intervals per horizon.

    Intervals are calibrated on backtests at the cutoffs of the latest ``cuts`` expanding folds.
    To avoid leakage, each backtest fits its category encodings and model only on data up to its
    cutoff. The errors are written to ``backtest_errors``, and the calibration is saved with the
    model; ``use_saved`` loads both instead of fitting. Interval coverage in the test year is
    written to ``bounded_forecast_coverage``.
    """
    workspace = Workspace(spark, output_dir)
    history_df = Tables(spark, data_dir).history()
    with settings_of(spark, SHUFFLE_CLEANUP_SETTINGS):
        lagged_df = _add_lag_features(history_df.filter(split.before_test()))
        if not use_saved:
            _fit_and_calibrate(
                workspace, BOUNDED_MODEL, "backtest_errors", lagged_df, settings, cuts
            )
    forecasts_df = _forecast_with_intervals(workspace, BOUNDED_MODEL, lagged_df)
    actuals_df = history_df.filter(split.in_test()).select(*PANEL_KEY, "sales")
    value_cols = ["sales", "predicted", "lower_95", "upper_95", "calibration_errors"]
    joined_df = forecasts_df.join(actuals_df, PANEL_KEY, "left")
    table = workspace.table("bounded_forecasts")
    table.replace(joined_df.select(*SERIES_KEY, "horizon", "date", *value_cols))
    coverage_df = conformal.coverage_by_horizon(table.read())
    workspace.table("bounded_forecast_coverage").replace(coverage_df)
    return table.read()


def issue_bounded_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = 6,
    settings: TreeSettings = CALIBRATION_SETTINGS,
    cuts: int = splits.NUM_FOLDS,
    use_saved: bool = False,
    issue_as: str = BOUNDED_MODEL,
) -> DataFrame:
    """Issue tree forecasts with calibrated 95% intervals for the months after the history.

    The model and calibration are fitted on the full history, and the backtest errors are written
    to ``planning_backtest_errors``. ``use_saved`` applies the saved model and calibration to the
    current history. Every series with a complete last year is forecast. Rows are written to the
    workspace's forecast log under the model name ``issue_as``, where ``accuracy.interval_quality``
    can evaluate their intervals. A rerun issues only forecasts whose value or bounds have changed.
    """
    check_horizon(horizon)
    with settings_of(spark, SHUFFLE_CLEANUP_SETTINGS):
        workspace = Workspace(spark, output_dir)
        lagged_df = _add_lag_features(Tables(spark, data_dir).history())
        if not use_saved:
            errors_table = "planning_backtest_errors"
            _fit_and_calibrate(
                workspace, PLANNING_MODEL, errors_table, lagged_df, settings, cuts
            )
        forecasts_df = _forecast_with_intervals(
            workspace, PLANNING_MODEL, lagged_df, horizon
        )
        labeled_df = forecasts_df.withColumns(
            {"model": lit(issue_as), "method": lit("trees")}
        )
        issued_df = issue(workspace, _materialize_as_parquet(labeled_df))
    return issued_df.select(
        "model", *PANEL_KEY, "horizon", "predicted", "lower_95", "upper_95"
    )


def _add_lag_features(panel_df: DataFrame) -> DataFrame:
    """Add and materialize lag features. They use only past rows, so all cutoffs can share them."""
    return _materialize_as_parquet(panel_df.withColumns(features.lag_columns()))


def _materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which uses far less disk than a checkpoint."""
    return Workspace(rows.sparkSession).table("rows").replace(rows).read()


def _forecast_with_intervals(
    workspace: Workspace, name: str, lagged_df: DataFrame, horizon: int = _HORIZON
) -> DataFrame:
    saved = ModelStore.of(workspace).load_trees(name)
    calibration = Calibration(**saved.details["calibration"])
    return calibration.bound(_forecast(saved.model, saved.codes, lagged_df, horizon))


def _fit_and_calibrate(
    workspace: Workspace,
    name: str,
    errors_table: str,
    lagged_df: DataFrame,
    settings: TreeSettings,
    cuts: int,
) -> None:
    spark = workspace.spark
    temp_workspace = Workspace(workspace.spark)

    def run_backtest(cutoff: date) -> DataFrame:
        train_df = lagged_df.filter(col("date") <= cutoff)
        forecasts_df = _forecast(*_fit(train_df, settings), train_df).withColumn(
            "cut_date", lit(cutoff)
        )
        in_horizon = (col("date") > cutoff) & (
            col("date") <= add_months(lit(cutoff), _HORIZON)
        )
        errors_df = conformal.score_errors(forecasts_df, lagged_df.filter(in_horizon))
        return temp_workspace.table(f"errors-{cutoff}").replace(errors_df).read()

    backtests = {
        cutoff: partial(run_backtest, cutoff)
        for cutoff in _get_cutoff_dates(lagged_df)[:cuts]
    }
    fit_final_model = partial(_fit, lagged_df, settings)
    max_concurrency = max(_MAX_CONCURRENT_FIT_ROWS // max(lagged_df.count(), 1), 1)
    results = run_concurrently(
        spark, {name: fit_final_model, **backtests}, max_concurrency
    )
    model, codes = results.pop(name)
    empty_df = create_local_df(spark, [], _ERRORS_SCHEMA)
    all_errors_df = reduce(DataFrame.unionByName, results.values(), empty_df)
    stored_errors_df = (
        workspace.table(errors_table, partition_by="cut_date")
        .replace(all_errors_df)
        .read()
    )
    files.delete_temp_dir(spark, temp_workspace.folder)
    calibration = asdict(Calibration.fit(stored_errors_df, _HORIZON))
    ModelStore.of(workspace).save_trees(name, model, codes, calibration=calibration)


def _get_cutoff_dates(lagged_df: DataFrame) -> list[date]:
    """Return the training end date of each expanding fold, latest first."""
    trainable_df = filter_known_sales(lagged_df).dropna(
        subset=[f"lag_{lag}" for lag in features.LAGS]
    )
    return sorted(
        (fold.train_to for fold in splits.fold_ranges(trainable_df).collect()),
        reverse=True,
    )


def _fit(seen: DataFrame, settings: TreeSettings) -> tuple[TreeModel, StoredTable]:
    codes = Workspace(seen.sparkSession).table("codes", partition_by="category")
    dictionaries = read_dictionaries(codes.replace(encoding.fit_codes(seen)))
    return (
        trees.fit_trees(features.finalize_feature_rows(seen, dictionaries), settings),
        codes,
    )


def _forecast(
    model: TreeModel, codes: StoredTable, seen: DataFrame, horizon: int = _HORIZON
) -> DataFrame:
    forecasts_df = trees.forecast_recursively(
        model, seen, read_dictionaries(codes), horizon
    )
    return conformal.with_error_scale(forecasts_df, seen)
