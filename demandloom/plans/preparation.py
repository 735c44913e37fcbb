"""Prepare model inputs from the panel: calendar, gap filling, encoding, features, splits, scaling."""

import logging
from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandloom.operators import encoding, features, panel, splits
from demandloom.operators.moments import Moments
from demandloom.operators.splits import DEFAULT_SPLIT, YearSplit
from demandloom.schemas import MODEL_INPUTS, PANEL_KEY, PANEL_SCHEMA
from demandloom.session import run_concurrently
from demandloom.sources.models import read_dictionaries
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace

log = logging.getLogger(__name__)


def build_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and store the categorical, calendar, lag and rolling features for the tree models.

    Lags are row offsets within a series, and a row is kept only if all three are non-null. The
    category dictionaries are refitted and stored with the table, along with the history state.
    """
    table, _ = _rebuild_features(Workspace(spark, output_dir), Tables(spark, data_dir))
    return table.read()


def extend_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append feature rows for new months to the stored table, and return those rows.

    Existing rows and category codes are unchanged. The table is built first if it does not exist.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table, codes = get_or_build_features(workspace, tables, even_if_stale=True)
    recent_features = build_recent_features(workspace, tables, codes)
    staged_features = workspace.table("recent_features").replace(recent_features).read()
    table.append_new(staged_features, PANEL_KEY)
    return staged_features


def encode_with_stored_codes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode recent rows with the training data's category codes, and flag unseen categories."""
    tables = Tables(spark, data_dir)
    dictionaries = read_dictionaries(
        get_or_build_codes(Workspace(spark, output_dir), tables)
    )
    return encoding.encode(tables.recent(), dictionaries).select(
        *PANEL_KEY,
        *encoding.CODE_COLUMNS.values(),
        encoding.has_unseen_category().alias("has_unseen"),
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics by calendar month, so gaps do not shift them."""
    history = Tables(spark, data_dir).history("sales")
    return history.withColumns(features.lag_columns(by_calendar=True))


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in every series, so that row lags equal calendar lags."""
    return panel.fill_gaps(Tables(spark, data_dir).history())


def month_calendar(
    spark: SparkSession, data_dir: str, *, months_ahead: int = 12
) -> DataFrame:
    """Build the month dimension covering the history and the longest forecast horizon."""
    return panel.month_dimension(
        Tables(spark, data_dir).raw("monthly_demand"), months_ahead
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile training and current data: size, duplicates, date range, coverage, missing values."""
    tables = Tables(spark, data_dir)
    reference, current = (
        panel.profile_panel(tables.raw(table)).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, table in (
            ("reference", "monthly_demand"),
            ("current", "recent_demand"),
        )
    )
    return reference.unionByName(current)


def assign_time_splits(
    spark: SparkSession, data_dir: str, *, split: YearSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Label every row for training, validation, testing and drift comparison by its year."""
    return Tables(spark, data_dir).history("sales").withColumns(split.labels())


def expanding_folds(
    spark: SparkSession, data_dir: str, *, folds: int = splits.NUM_FOLDS
) -> DataFrame:
    """Build expanding-window folds, each with the seasonal naive error that a model must beat."""
    return splits.fold_baselines(
        panel.filter_known_sales(Tables(spark, data_dir).history("sales")), folds
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    split: YearSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit and save the optional input scaler on pre-test data, and apply it to the test year.

    ``train_tree_models(scaled=True)`` trains on scaled inputs and passes the scaler to scoring.
    """
    workspace = Workspace(spark, output_dir)
    table, _ = get_or_build_features(workspace, Tables(spark, data_dir))
    scaler = fit_and_save_scaler(workspace, table.read().filter(split.before_test()))
    scaled_columns = [scaler.standardized(name).alias(name) for name in MODEL_INPUTS]
    return table.read([split.test_year]).select(*PANEL_KEY, *scaled_columns)


def get_or_build_features(
    workspace: Workspace, tables: Tables, even_if_stale: bool = False
) -> tuple[StoredTable, StoredTable]:
    """Return the workspace's feature table, including appended months, and its category codes.

    Both are built if missing, and rebuilt if the history has changed unless ``even_if_stale``.
    """
    table = _feature_table(workspace)
    if table.exists():
        if even_if_stale or not _is_stale(table, tables):
            return table, get_or_build_codes(workspace, tables)
        log.warning(
            "The features in %s are older than the history; rebuilding.",
            workspace.folder,
        )
    return _rebuild_features(workspace, tables)


def get_or_build_codes(workspace: Workspace, tables: Tables) -> StoredTable:
    """Return the feature table's category codes, or else codes fitted once on the history."""
    codes = _code_table(workspace)
    if not codes.exists():
        codes.replace(encoding.fit_codes(tables.raw("monthly_demand")))
    return codes.at(_feature_table(workspace).notes().get("codes_version"))


def build_recent_features(
    workspace: Workspace, tables: Tables, codes: StoredTable
) -> DataFrame:
    """Build feature rows for the keys in ``recent_demand`` that are not in the history.

    The workspace stores the latest version of every delivered row, so lags can use earlier
    deliveries and months can be loaded one at a time.
    """
    delivered_table = workspace.table(
        "arrived_months", partition_by="date", schema=PANEL_SCHEMA
    )
    recent = tables.recent()
    previous = delivered_table.read().join(recent, PANEL_KEY, "left_anti")
    delivered_table.upsert(recent, PANEL_KEY)
    combined = recent.withColumn("is_recent", lit(True)).unionByName(
        previous.withColumn("is_recent", lit(False))
    )
    return features.build_new_feature_rows(
        tables.history("sales"), combined, read_dictionaries(codes)
    )


def fit_and_save_scaler(workspace: Workspace, training_rows: DataFrame) -> Moments:
    """Fit and publish the input scaler, then reload it so it matches what downstream jobs read."""
    scaler_store = workspace.documents("scaler")
    version = scaler_store.publish(asdict(Moments.fit(training_rows, MODEL_INPUTS)))
    return Moments(**scaler_store.read(version))


def _is_stale(table: StoredTable, tables: Tables) -> bool:
    """Return whether the history changed since the table was built, or False if there is none."""
    try:
        return table.notes().get("history") != tables.history_state()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning(
            "%s has no history to check the stored features against.", tables.folder
        )
        return False


def _rebuild_features(
    workspace: Workspace, tables: Tables
) -> tuple[StoredTable, StoredTable]:
    """Rebuild features and codes. New codes apply only once the table referencing them commits."""
    fit_codes = partial(encoding.fit_codes, tables.raw("monthly_demand"))
    steps = {"codes": fit_codes, "state": tables.history_state}
    fitted_codes, state = run_concurrently(workspace.spark, steps).values()
    codes = _code_table(workspace).replace(fitted_codes).at()
    feature_rows = features.build_feature_rows(
        tables.history(), read_dictionaries(codes)
    )
    table = _feature_table(workspace).replace(
        feature_rows, codes_version=codes.version, history=state
    )
    return table, codes


def _feature_table(workspace: Workspace) -> StoredTable:
    return workspace.table("features", partition_by="year")


def _code_table(workspace: Workspace) -> StoredTable:
    return workspace.table("category_codes", partition_by="category")
