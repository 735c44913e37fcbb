"""A global gradient-boosted tree model across all series, built on Spark ML."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from demandloom.exceptions import EmptyTrainingSetError
from demandloom.functions import calendar
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.literals import create_local_df
from demandloom.operators import boosting
from demandloom.operators.encoding import encode
from demandloom.operators.features import LAGS, next_lag_columns
from demandloom.operators.moments import Moments
from demandloom.operators.panel import filter_known_sales
from demandloom.schemas import MODEL_INPUTS, PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint

# Temporary columns used during prediction: the feature vector and the ensemble's raw output.
VECTOR, OUTPUT = "_inputs", "_output"

_ROWS_WORTH_A_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000

# Larger training sets use ``boosting``, which needs fewer passes and costs less per row.
_MOST_ROWS_FOR_SPARK_ML = 100_000

# Round the means so that floating-point summation order does not affect the model.
_MEAN_DECIMALS = 6


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    ``learning_rate`` is Spark's step size along the gradient, which is twice the residual.
    ``row_fraction`` is sampled per tree and ``input_fraction`` per split.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    row_fraction: float = 0.8
    input_fraction: float = 0.8
    min_leaf_rows: int = 1
    bins: int = 256
    seed: int = 42


def build_model_variants(settings: TreeSettings) -> dict[str, TreeSettings]:
    """Return the given settings and a variant with no row subsampling and a minimum leaf size of 20."""
    return {
        "trees_a": settings,
        "trees_b": replace(settings, row_fraction=1.0, min_leaf_rows=20),
    }


DEFAULT_TREE_SETTINGS = TreeSettings()
TREE_MODELS = build_model_variants(DEFAULT_TREE_SETTINGS)
LIVE_MODEL = "trees_a"


@dataclass(frozen=True)
class InputLayout:
    """Defines how columns are assembled into a model's feature vector.

    Spark's trees do not support missing values, so nulls are imputed with the training mean.
    ``scaler`` is set if the model was trained on standardized features.
    """

    names: Sequence[str]
    means: Sequence[float]
    scaler: Moments | None = None

    def vector(self) -> Column:
        """Return the feature vector as a column expression."""
        imputed_cols = [
            coalesce(value, lit(mean))
            for value, mean in zip(
                _inputs(self.names, self.scaler), self.means, strict=True
            )
        ]
        return array_to_vector(array(*imputed_cols))


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with the input layout and settings needed for inference and retraining."""

    ensemble: GBTRegressionModel
    layout: InputLayout
    settings: TreeSettings
    partitions: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, which is never null or negative."""
        scored_df = self.ensemble.transform(
            rows.withColumn(VECTOR, self.layout.vector())
        )
        return scored_df.withColumn("predicted", clip_at_zero(col(OUTPUT))).drop(
            VECTOR, OUTPUT
        )


def get_training_partition_count(rows: int) -> int:
    """Return the training partition count. It affects the model, so it depends only on the row count.

    Partition size and the number of histograms to merge both grow with the square root of the row
    count, up to the maximum partition size. A task's overhead is comparable to processing
    ``_ROWS_WORTH_A_TASK`` rows, so excess partitions take cores away from concurrent fits.
    """
    balanced_count = math.sqrt(rows / _ROWS_WORTH_A_TASK)
    return max(round(balanced_count), math.ceil(rows / _MAX_ROWS_PER_TASK))


def importances(nodes_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each feature's share of the total squared-error reduction, in ascending order.

    ``nodes_df`` is the node table of a saved ensemble. The first tree is fitted to sales and the
    others to twice the residual, so their gains are divided by 4 to put all on the same scale.
    If no split reduces the error, all importances are 0 and every feature is flagged ``is_top``.
    """
    gain_scale = when(col("treeID") == 0, 1.0).otherwise(0.25)
    error_reduction = F.sum(
        gain_scale * col("nodeData.gain") * col("nodeData.rawCount")
    )
    splits_df = nodes_df.filter(col("nodeData.leftChild") >= 0)
    gains = dict(
        splits_df.groupBy("nodeData.split.featureIndex").agg(error_reduction).collect()
    )
    total_gain = sum(gains.values()) or 1.0
    shares = [gains.get(index, 0.0) / total_gain for index in range(len(names))]
    ranked_rows = [
        (name, share, rank, share == max(shares))
        for rank, (share, name) in enumerate(sorted(zip(shares, names)), start=1)
    ]
    schema = "feature string, importance double, sort_order int, is_top boolean"
    return create_local_df(nodes_df.sparkSession, ranked_rows, schema)


def fit_trees(
    features: DataFrame, settings: TreeSettings, scaler: Moments | None = None
) -> TreeModel:
    """Train a sales model on ``MODEL_INPUTS``. ``features`` should be stored or checkpointed."""
    layout, row_count = fit_input_layout(features, MODEL_INPUTS, scaler)
    ensemble = fit_gbt(
        features.withColumn(VECTOR, layout.vector()), settings, row_count
    )
    return TreeModel(
        ensemble, layout, settings, get_training_partition_count(row_count)
    )


def fit_input_layout(
    features: DataFrame, names: Sequence[str], scaler: Moments | None = None
) -> tuple[InputLayout, int]:
    """Compute feature means over rows with known sales, and return the layout and the row count."""
    mean_exprs = [
        F.round(avg(value), _MEAN_DECIMALS) for value in _inputs(names, scaler)
    ]
    row_count, *means = (
        filter_known_sales(features).agg(count("*"), *mean_exprs).first()
    )
    if not row_count:
        raise EmptyTrainingSetError(
            "No feature rows with sales: a series needs 13 months to give one."
        )
    return InputLayout(names, [mean or 0.0 for mean in means], scaler), row_count


def fit_gbt(
    vectors_df: DataFrame, settings: TreeSettings, rows: int
) -> GBTRegressionModel:
    """Fit the ensemble on panel rows with known sales and a feature vector; ``rows`` is their count.

    Spark's booster makes one pass per tree level, so the data is partitioned and sorted once, then
    checkpointed to avoid recomputation after executor loss. Spark ML samples per partition, so the
    partitioning depends only on the row count and keys: the same data and seed give the same model
    on any cluster. The same guarantee holds for ``boosting``.
    """
    booster = GBTRegressor(
        featuresCol=VECTOR,
        labelCol="sales",
        predictionCol=OUTPUT,
        lossType="squared",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.input_fraction)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    labelled_df = filter_known_sales(vectors_df)
    num_partitions = get_training_partition_count(rows)
    if rows > _MOST_ROWS_FOR_SPARK_ML and boosting.supports_settings(settings):
        examples_df = labelled_df.select(
            xxhash64(*PANEL_KEY).alias("key"),
            col("sales").cast("double").alias("label"),
            vector_to_array(VECTOR).alias("inputs"),
        )
        return boosting.fit(examples_df, rows, settings, num_partitions, like=booster)
    partitioned_df = labelled_df.repartition(
        num_partitions, *PANEL_KEY
    ).sortWithinPartitions(*PANEL_KEY)
    return booster.fit(checkpoint(partitioned_df.select("sales", VECTOR)))


def forecast_recursively(
    model: TreeModel,
    panel_df: DataFrame,
    lookup_dfs: Mapping[str, DataFrame],
    horizon: int,
    fill_gaps: bool = False,
) -> DataFrame:
    """Forecast every series with a complete trailing year, feeding predictions back in as lags.

    With ``fill_gaps``, one month of sales in that year is enough and missing months are mean-imputed.
    Each series is one row holding its recent sales as an array, so all steps run in one stage
    without a shuffle. Future months assume no promotion and the latest price and discount.
    """
    max_lag = max(LAGS)
    latest_date = panel_df.select(F.max("date")).scalar()
    months_ago = calendar.month_index("last_date") - calendar.month_index()
    last_year_df = (
        filter_known_sales(panel_df)
        .filter(col("date") > add_months(latest_date, -max_lag))
        .withColumn("last_date", latest_date)
        .groupBy(*SERIES_KEY, "last_date")
        .agg(
            map_from_entries(collect_list(struct(months_ago, "sales"))).alias("by_age"),
            avg("sales").alias("usual"),
            max_by("price_avg", "date").alias("price_avg"),
            max_by("competitor_discount", "date").alias("competitor_discount"),
        )
        .filter(size("by_age") >= (1 if fill_gaps else max_lag))
    )
    history = [
        coalesce(col("by_age")[offset], "usual") for offset in reversed(range(max_lag))
    ]
    active_df = last_year_df.withColumn("path", array(*history)).drop("by_age", "usual")
    series_df = encode(active_df, lookup_dfs)
    lags = next_lag_columns(col("path"))
    for step in range(1, horizon + 1):
        month = add_months("last_date", step)
        inputs = {
            "promotion": lit(0),
            "is_holiday_month": calendar.is_holiday_month(month),
        }
        scored_df = model.predict(
            series_df.withColumns(inputs | calendar.calendar_features(month) | lags)
        )
        extended_path = concat("path", array("predicted"))
        series_df = scored_df.withColumn("path", extended_path).select(
            *series_df.columns
        )
    steps = posexplode(F.slice("path", max_lag + 1, horizon)).alias(
        "index", "predicted"
    )
    return series_df.select(*SERIES_KEY, "last_date", steps).select(
        *SERIES_KEY,
        (col("index") + 1).alias("horizon"),
        add_months("last_date", col("index") + 1).alias("date"),
        "predicted",
    )


def _inputs(names: Sequence[str], scaler: Moments | None) -> list[Column]:
    return [
        scaler.standardized(name) if scaler else col(name).cast("double")
        for name in names
    ]
