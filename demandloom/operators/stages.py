"""Spark ML pipelines for the tree models: encoding, optional scaling, imputation, trees, clipping.

A fitted pipeline is self-contained and can be restored with ``PipelineModel.load``. It adds
``predicted`` to rows that have the lag and calendar features and unencoded string categories.

Spark's built-in stages are unsuitable for the first three steps. ``StringIndexer`` collects every
region to the driver, ``StandardScaler`` rejects nulls, and ``Imputer`` fails on an all-null column.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from demandloom.operators import encoding, trees
from demandloom.operators.joins import broadcast_each_if_small
from demandloom.operators.moments import Moments
from demandloom.operators.panel import filter_known_sales
from demandloom.operators.trees import (
    DEFAULT_TREE_SETTINGS,
    InputLayout,
    TreeModel,
    TreeSettings,
)
from demandloom.schemas import MODEL_INPUTS
from demandloom.session import checkpoint
from demandloom.sources.stored import StoredTable

_SCALED_SUFFIX = "_scaled"


def build_tree_pipeline(
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    scaled: bool = False,
    codes: DataFrame | None = None,
) -> Pipeline:
    """Build an unfitted pipeline for stored feature rows, reusing ``codes`` instead of fitting if given."""
    encoder = CategoryEncoder() if codes is None else CategoryEncoderModel(codes)
    scaler_stages = [InputScaler(inputCols=MODEL_INPUTS)] if scaled else []
    imputer = MeanImputer(inputCols=_imputed_column_names(MODEL_INPUTS, scaled))
    booster = BoostedTrees(settings=asdict(settings))
    return Pipeline(
        stages=[
            encoder,
            *scaler_stages,
            imputer,
            booster,
            _build_clipping_stage(scaled),
        ]
    )


def to_pipeline_model(model: TreeModel, codes: DataFrame) -> PipelineModel:
    """Convert ``model`` to an equivalent ``PipelineModel`` that encodes categories with ``codes``."""
    input_cols = list(model.layout.names)
    scaler = model.layout.scaler
    scaler_stages = (
        [InputScalerModel(inputCols=input_cols, moments=asdict(scaler))]
        if scaler
        else []
    )
    imputer = MeanImputerModel(
        inputCols=_imputed_column_names(input_cols, bool(scaler)),
        means=list(model.layout.means),
    )
    return PipelineModel(
        [
            CategoryEncoderModel(codes),
            *scaler_stages,
            imputer,
            model.ensemble,
            _build_clipping_stage(bool(scaler)),
        ]
    )


def code_table(spark: SparkSession, stage_path: str) -> StoredTable:
    """Return the category code table in the directory of a saved ``CategoryEncoderModel``."""
    return StoredTable(spark, f"{stage_path}/codes", partition_by="category")


class _BaseStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take their params as keyword arguments and persist them."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class CategoryEncoder(_BaseStage, Estimator):
    """Assigns ordinal codes to brands, regions and discount levels in code-point order."""

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        return CategoryEncoderModel(checkpoint(encoding.fit_codes(dataset)))


class CategoryEncoderModel(_BaseStage, Model):
    """Sets the three code columns, with -1 for null and unseen values. ``codes`` stays a DataFrame."""

    def __init__(self, codes: DataFrame | None = None):
        super().__init__()
        self.codes = codes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        category = col("category")
        lookup_dfs = {
            name: self.codes.filter(category == name) for name in encoding.CODE_COLUMNS
        }
        return encoding.encode(dataset, broadcast_each_if_small(lookup_dfs))

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the code table alongside the params."""
        return _CategoryEncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and the code table."""
        return _CategoryEncoderReader(cls)


class _CategoryEncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        code_table(self.sparkSession, path).replace(self.instance.codes)


class _CategoryEncoderReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryEncoderModel:
        encoder = super().load(path)
        encoder.codes = code_table(self.sparkSession, path).read()
        return encoder


class InputScaler(_BaseStage, Estimator, HasInputCols):
    """Computes the mean and population standard deviation of each input column, ignoring nulls."""

    def _fit(self, dataset: DataFrame) -> "InputScalerModel":
        input_cols = self.getInputCols()
        return InputScalerModel(
            inputCols=input_cols, moments=asdict(Moments.fit(dataset, input_cols))
        )


class InputScalerModel(_BaseStage, Model, HasInputCols):
    """Adds the standardized inputs as one struct column, leaving the original columns unchanged."""

    moments = Param(Params._dummy(), "moments", "the means and deviations, by input")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = Moments(**self.getOrDefault(self.moments))
        scaled_cols = [
            scaler.standardized(name).alias(name) for name in self.getInputCols()
        ]
        return dataset.withColumn(_SCALED_SUFFIX, struct(*scaled_cols))


class MeanImputer(_BaseStage, Estimator, HasInputCols):
    """Computes the mean of each input column over rows with known sales, or 0 if it is all null."""

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        layout, _ = trees.fit_input_layout(dataset, self.getInputCols())
        return MeanImputerModel(inputCols=layout.names, means=layout.means)


class MeanImputerModel(_BaseStage, Model, HasInputCols):
    """Assembles the feature vector in ``inputCols`` order, imputing nulls with the training means."""

    means = Param(Params._dummy(), "means", "the training mean of each input")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = InputLayout(self.getInputCols(), self.getOrDefault(self.means))
        return dataset.withColumn(trees.VECTOR, layout.vector())


class BoostedTrees(_BaseStage, Estimator):
    """Fits gradient-boosted trees, partitioning deterministically to get the same model on any cluster."""

    settings = Param(Params._dummy(), "settings", "the fields of TreeSettings")

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        settings = TreeSettings(**self.getOrDefault(self.settings))
        return trees.fit_gbt(dataset, settings, filter_known_sales(dataset).count())


def _imputed_column_names(input_cols: Sequence[str], scaled: bool) -> list[str]:
    return [f"{_SCALED_SUFFIX}.{name}" if scaled else name for name in input_cols]


def _build_clipping_stage(scaled: bool) -> SQLTransformer:
    """Build the final stage, which clips predictions at 0 and drops the temporary columns."""
    temp_cols = ", ".join(
        [trees.VECTOR, trees.OUTPUT, *([_SCALED_SUFFIX] if scaled else [])]
    )
    predicted_expr = f"greatest({trees.OUTPUT}, 0D) AS predicted"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({temp_cols}), {predicted_expr} FROM __THIS__"
    )
