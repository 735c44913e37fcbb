"""Training, comparing and tuning the boosted-tree models.

The jobs train on the workspace's feature table, including months appended by
``extend_feature_table``. The table is rebuilt if it is missing or the history has
changed since it was built, so no model is trained on stale features.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from demandloom.exceptions import EmptyTrainingSetError
from demandloom.functions import errors
from demandloom.operators import (
    accuracy,
    cold_start,
    kpis,
    leaderboard,
    splits,
    trees,
    tuning,
)
from demandloom.operators.leaderboard import MARKET_MODEL
from demandloom.operators.moments import Moments
from demandloom.operators.panel import filter_known_sales
from demandloom.operators.splits import DEFAULT_SPLIT, YearSplit
from demandloom.operators.trees import LIVE_MODEL, DEFAULT_TREE_SETTINGS, TreeSettings
from demandloom.plans.forecasting import (
    MARKET_PREDICTIONS,
    check_horizon,
    train_market_model,
)
from demandloom.plans.preparation import get_or_build_features, fit_and_save_scaler
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint, run_concurrently
from demandloom.sources.issued import issue
from demandloom.sources.models import ModelStore, load_trees, read_dictionaries
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

TEST_PREDICTIONS = "tree_predictions"

# Saved separately from the two default models: the tuned model and the full-history model.
TUNED_MODEL = "trees_tuned"
PLANNING_MODEL = "trees_full"

TUNING_CANDIDATES = (
    TreeSettings(rounds=200, max_depth=4),
    TreeSettings(rounds=300, max_depth=5),
)


class _TreeTrainingResult(NamedTuple):
    predictions: DataFrame
    importances: DataFrame


def train_tree_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    use_tuned: bool = False,
    models: Mapping[str, TreeSettings] | None = None,
    scaled: bool = False,
) -> DataFrame:
    """Train the tree models on the training and validation years, and predict the test year.

    Each model is saved with its category codes, plus a feature scaler if ``scaled``. Writes the
    predictions, feature importances and residual histograms, and publishes the metrics.
    The two default models are derived from ``settings``, or from the workspace's tuned
    hyperparameters if ``use_tuned`` is set. Pass ``models`` to train other models instead.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    models = models or trees.build_model_variants(
        _load_tuned_settings(workspace) if use_tuned else settings
    )
    features, codes = get_or_build_features(workspace, tables)
    scaler = (
        fit_and_save_scaler(workspace, features.read().filter(split.before_test()))
        if scaled
        else None
    )
    steps = _build_training_steps(
        features, codes, ModelStore.of(workspace), models, split, scaler
    )
    predictions = _write_diagnostics(workspace, run_concurrently(spark, steps))
    metrics = predictions.groupBy("model").agg(*errors.error_metrics())
    workspace.documents("tree_metrics").publish(leaderboard.metrics_document(metrics))
    return predictions


def train_live_model(workspace: Workspace, data_dir: str) -> None:
    """Train and save only the default ``trees_a``, the initial production model."""
    models = {LIVE_MODEL: trees.TREE_MODELS[LIVE_MODEL]}
    train_tree_models(
        workspace.spark, data_dir, output_dir=workspace.folder, models=models
    )


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    use_tuned: bool = False,
    models: Mapping[str, TreeSettings] | None = None,
    skip_market: bool = False,
) -> DataFrame:
    """Train, save and compare the market and tree models, then publish ``metrics``.

    A model with no training data or invalid hyperparameters is logged and excluded from the
    comparison. Any other error fails the job before anything is published.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    models = models or trees.build_model_variants(
        _load_tuned_settings(workspace) if use_tuned else settings
    )
    features, codes = get_or_build_features(workspace, tables)
    steps = _build_training_steps(
        features, codes, ModelStore.of(workspace), models, split
    )
    if not skip_market:
        steps[MARKET_MODEL] = partial(
            train_market_model,
            spark,
            data_dir,
            output_dir=workspace.folder,
            split=split,
        )
    results = _run_training_steps(spark, steps)

    market_predictions = results.pop(MARKET_MODEL, None)
    prediction_dfs = [_write_diagnostics(workspace, results)] if results else []
    prediction_dfs += (
        []
        if market_predictions is None
        else [_union_model_predictions({MARKET_MODEL: market_predictions})]
    )
    predictions = reduce(
        DataFrame.union,
        (df.select("model", "sales", "predicted") for df in prediction_dfs),
    )
    metrics = predictions.groupBy("model").agg(
        count("*").alias("test_rows"), *errors.error_metrics()
    )
    ranked = checkpoint(
        leaderboard.mark_best(metrics.withColumns(errors.rounded_error_metrics()))
    )
    workspace.documents("metrics").publish(leaderboard.metrics_document(ranked))
    comparison_row = leaderboard.comparison_tables(ranked, "model").first()
    log.info("Model comparison:\n%s", comparison_row["comparison"])
    return ranked.select(
        "model",
        "grain",
        "test_rows",
        *errors.METRIC_DECIMALS,
        "is_best",
        "best_in_grain",
    )


def compare_models_on_market(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    use_saved: bool = False,
) -> DataFrame:
    """Compare the market and tree models at the same grain: total monthly market sales.

    Trains all three first, unless ``use_saved`` is set to reuse the saved test-year predictions.
    """
    workspace = Workspace(spark, output_dir)
    if not use_saved:
        train_and_compare_models(
            spark, data_dir, output_dir=workspace.folder, split=split, settings=settings
        )
    market_predictions = _union_model_predictions(
        {MARKET_MODEL: workspace.table(MARKET_PREDICTIONS).read()}
    )
    series_predictions = (
        workspace.table(TEST_PREDICTIONS).read().select(*market_predictions.columns)
    )
    actuals = kpis.market_totals(
        Tables(spark, data_dir).history("sales").filter(split.in_test())
    )
    comparison = accuracy.compare_on_market(
        market_predictions.union(series_predictions), actuals
    )
    return workspace.table("market_comparison").replace(comparison).read()


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = LIVE_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank a saved tree model's features by their share of the total error reduction."""
    return load_trees(spark, model_dir, model).importances()


def recursive_tree_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = 6,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Fit a tree model on the full history and recursively forecast every active series."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model, dictionaries = _fit_planning_model(workspace, tables, settings)
    forecasts = trees.forecast_recursively(
        model, tables.history(), dictionaries, horizon
    )
    return workspace.table("tree_forecasts").replace(forecasts).read()


def issue_series_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = 6,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Forecast every series with sales in the last year and write the results to one forecast log.

    Series with a year of observations use the tree model, even if they have gaps. Cold-start
    series use a peer baseline, falling back to their own level. Jobs given the workspace as a
    data directory, e.g. ``work,data``, read this log in place of ``forecast_log``.
    """
    check_horizon(horizon)
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    active_series = checkpoint(cold_start.selling_series(tables.history("sales")))
    baselines = cold_start.peer_baselines(
        tables.history("sales"), tables.raw("brand_catalog")
    )
    forecasts = cold_start.flat_forecasts(active_series, baselines, horizon)
    established = active_series.filter(
        col("observations") >= cold_start.ESTABLISHED_MONTHS
    )
    if not established.isEmpty():
        model, dictionaries = _fit_planning_model(workspace, tables, settings)
        actuals = filter_known_sales(tables.history())
        recursive_forecasts = trees.forecast_recursively(
            model, actuals, dictionaries, horizon, fill_gaps=True
        )
        tree_forecasts = recursive_forecasts.join(established, SERIES_KEY).withColumn(
            "method", lit("trees")
        )
        forecasts = forecasts.union(tree_forecasts.select(*forecasts.columns))
    forecasts = checkpoint(forecasts.select(lit(accuracy.CHAMPION).alias("model"), "*"))
    cold_start.check_complete(forecasts, active_series, horizon)
    return issue(workspace, forecasts).select(*forecasts.columns)


def tune_trees_rolling_origin(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    candidates: Sequence[TreeSettings] = TUNING_CANDIDATES,
    folds: int = splits.NUM_FOLDS,
) -> DataFrame:
    """Tune hyperparameters with expanding-window cross-validation on data before the test year.

    Selects the lowest mean MAPE, breaking ties by lower depth. Each trial's settings and metrics
    are published to ``tuning_trials``, and the best settings to ``chosen_settings``, which the
    training jobs read when ``use_tuned`` is set.
    """
    workspace = Workspace(spark, output_dir)
    features, _ = get_or_build_features(workspace, Tables(spark, data_dir))
    return tuning.trial_table(
        spark, _tune(workspace, features, split, candidates, folds)
    )


def tune_and_train_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
    candidates: Sequence[TreeSettings] = TUNING_CANDIDATES,
    folds: int = splits.NUM_FOLDS,
    settings: TreeSettings | None = None,
    name: str = TUNED_MODEL,
) -> DataFrame:
    """Tune on historical folds, train model ``name`` with the best settings, and test it once.

    Passing ``settings`` skips tuning. The run's name, settings and metrics are published to
    ``training_runs``, and the scoring jobs can load the model by that name.
    """
    workspace = Workspace(spark, output_dir)
    features, codes = get_or_build_features(workspace, Tables(spark, data_dir))
    trials = [] if settings else _tune(workspace, features, split, candidates, folds)
    settings = settings or _load_tuned_settings(workspace)
    train = _build_training_steps(
        features, codes, ModelStore.of(workspace), {name: settings}, split
    )[name]
    predictions = (
        workspace.table(f"{name}_predictions").replace(train().predictions).read()
    )
    metrics = predictions.agg(*errors.error_metrics()).first()
    run = {"model": name, "settings": asdict(settings), **metrics.asDict()}
    workspace.documents("training_runs").publish(run)

    cv_mape, runner_up_cv_mape, *_ = [*tuning.mean_mapes(trials).values(), None, None]
    mapes = {
        "cv_mape": cv_mape,
        "rival_cv_mape": runner_up_cv_mape,
        "test_mape": metrics["mape"],
    }
    return predictions.select(
        "*",
        lit(settings.rounds).alias("rounds"),
        lit(settings.max_depth).alias("max_depth"),
        *(lit(mape).cast("double").alias(column) for column, mape in mapes.items()),
    )


def _tune(
    workspace: Workspace,
    features: StoredTable,
    split: YearSplit,
    candidates: Sequence[TreeSettings],
    folds: int,
) -> list[tuning.Trial]:
    """Run and publish the trials, falling back to the default settings if no fold can be scored."""
    trials = tuning.run_trials(
        features.read().filter(split.before_test()), candidates, folds
    )
    best_settings = tuning.best_settings(
        [trial for trial in trials if trial.mape is not None]
    )
    workspace.documents("tuning_trials").publish([asdict(trial) for trial in trials])
    workspace.documents("chosen_settings").publish(
        asdict(best_settings or DEFAULT_TREE_SETTINGS)
    )
    return trials


def _load_tuned_settings(workspace: Workspace) -> TreeSettings:
    best_settings = workspace.documents("chosen_settings").latest()
    if best_settings is None:
        raise FileNotFoundError(f"No settings have been tuned in {workspace.folder}.")
    return TreeSettings(**best_settings)


def _fit_planning_model(
    workspace: Workspace, tables: Tables, settings: TreeSettings
) -> tuple[trees.TreeModel, Mapping[str, DataFrame]]:
    """Fit and save a model on the full feature table; return it with its category dictionaries."""
    features, codes = get_or_build_features(workspace, tables)
    model = trees.fit_trees(features.read(), settings)
    ModelStore.of(workspace).save_trees(PLANNING_MODEL, model, codes)
    return model, read_dictionaries(codes)


def _build_training_steps(
    features: StoredTable,
    codes: StoredTable,
    store: ModelStore,
    models: Mapping[str, TreeSettings],
    split: YearSplit,
    scaler: Moments | None = None,
) -> dict[str, Callable[[], _TreeTrainingResult]]:
    """Build one callable per model that trains it, saves it and predicts the test year."""
    train_df = features.read().filter(split.in_final_fit())
    test_df = filter_known_sales(features.read([split.test_year]))

    def train(name: str) -> _TreeTrainingResult:
        model = trees.fit_trees(train_df, models[name], scaler)
        saved_model = store.save_trees(name, model, codes)
        predictions = model.predict(test_df).select(*PANEL_KEY, "sales", "predicted")
        return _TreeTrainingResult(predictions, saved_model.importances())

    return {name: partial(train, name) for name in models}


def _write_diagnostics(
    workspace: Workspace, results: Mapping[str, _TreeTrainingResult]
) -> DataFrame:
    """Write predictions, feature importances and residual histograms; return the predictions."""
    predictions = _union_model_predictions(
        {name: result.predictions for name, result in results.items()}
    )
    importances = _union_model_predictions(
        {name: result.importances for name, result in results.items()}
    )
    saved_predictions = workspace.table(TEST_PREDICTIONS).replace(predictions).read()
    workspace.table("tree_importances").replace(importances)
    workspace.table("tree_residual_histograms").replace(
        accuracy.residual_bins(saved_predictions)
    )
    return saved_predictions


def _run_training_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run the steps concurrently and return the successful results. Raise if none succeed."""

    def try_run_step(name: str) -> Any:
        try:
            return steps[name]()
        except (EmptyTrainingSetError, IllegalArgumentException):
            log.exception("Model %s is unavailable and is left out.", name)
            return None

    results = run_concurrently(
        spark, {name: partial(try_run_step, name) for name in steps}
    )
    succeeded = {name: result for name, result in results.items() if result is not None}
    if not succeeded:
        raise EmptyTrainingSetError(
            "No model could be trained; the log has the reasons."
        )
    return succeeded


def _union_model_predictions(predictions: Mapping[str, DataFrame]) -> DataFrame:
    model_dfs = [
        df.select(lit(name).alias("model"), "*") for name, df in predictions.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)
