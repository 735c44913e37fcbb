"""Model registry that stores models by name and version."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from demandloom.exceptions import ModelNotFoundError
from demandloom.operators import stages, trees
from demandloom.operators.encoding import CODE_COLUMNS
from demandloom.operators.joins import broadcast_each_if_small
from demandloom.operators.moments import Moments
from demandloom.operators.seasonal import ORDER_COLUMNS
from demandloom.operators.trees import LIVE_MODEL, InputLayout, TreeModel, TreeSettings
from demandloom.sources.documents import DocumentLog
from demandloom.sources.files import subfolders
from demandloom.sources.stored import StoredTable
from demandloom.sources.workspace import Workspace

# Alias for the most recently promoted tree model, or LIVE_MODEL if none has been promoted.
PRODUCTION = "production"


def read_dictionaries(codes: StoredTable) -> Mapping[str, DataFrame]:
    """Read one dictionary per categorical column from a stored code table.

    Dictionaries measured as small get a broadcast hint, so low-cardinality columns do not cause
    join skew. Larger ones use a shuffle join.
    """
    return broadcast_each_if_small(
        {category: codes.read([category]) for category in CODE_COLUMNS}
    )


@dataclass(frozen=True)
class SavedTreeModel:
    """A saved tree model with its training-time category codes and model card ``details``.

    ``folder`` is the path to a Spark ML pipeline containing everything needed for inference.
    """

    model: TreeModel
    codes: StoredTable
    version: int
    folder: str
    details: Mapping

    @cached_property
    def dictionaries(self) -> Mapping[str, DataFrame]:
        """The category dictionaries, cached so the broadcast size check runs only once."""
        return read_dictionaries(self.codes)

    def package(self) -> PipelineModel:
        """Load the model as a Spark ML pipeline that accepts categories as strings."""
        return PipelineModel.load(self.folder)

    def importances(self) -> DataFrame:
        """Return each feature's share of the model's total reduction in squared error."""
        _, ensemble_dir = _locate_model_artifacts(self.codes.spark, self.folder)
        nodes = self.codes.spark.read.parquet(f"{ensemble_dir}/data")
        return trees.importances(nodes, self.model.layout.names)


@dataclass(frozen=True)
class Promotion:
    """A model promotion to production, with its sequence ``number`` and monitoring baseline."""

    number: int
    model: str
    version: int
    mape: float
    baseline: Moments
    trained_before: str


@dataclass(frozen=True)
class ModelStore:
    """A model registry. A version is committed by publishing its model card after its artifacts."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, workspace: Workspace) -> "ModelStore":
        """Return the model store for a workspace."""
        return cls(workspace.spark, f"{workspace.folder}/models")

    def has(self, name: str) -> bool:
        """Return whether any version of the model exists."""
        return self._cards(name).count() > 0

    def save_trees(
        self, name: str, model: TreeModel, codes: StoredTable, **details
    ) -> SavedTreeModel:
        """Save a tree model and its codes as a new version, with ``details`` in its model card."""
        dir_name = f"trees-{uuid.uuid4().hex}"
        pipeline_dir = f"{self.folder}/{name}/{dir_name}"
        stages.to_pipeline_model(model, codes.read()).save(pipeline_dir)
        card = {
            "files": dir_name,
            "settings": asdict(model.settings),
            "partitions": model.partitions,
            "layout": asdict(model.layout),
            "details": details,
        }
        saved_codes, _ = _locate_model_artifacts(self.spark, pipeline_dir)
        return SavedTreeModel(
            model, saved_codes, self._cards(name).publish(card), pipeline_dir, details
        )

    def load_trees(self, name: str, version: int | None = None) -> SavedTreeModel:
        """Load a tree model version, defaulting to the latest."""
        if name == PRODUCTION:
            promotion = self.promotion()
            name, version = (
                (promotion.model, promotion.version)
                if promotion
                else (LIVE_MODEL, None)
            )
        version, card = self._card(name, version)
        pipeline_dir = f"{self.folder}/{name}/{card['files']}"
        layout = card["layout"]
        scaler = Moments(**layout["scaler"]) if layout["scaler"] else None
        codes, ensemble_dir = _locate_model_artifacts(self.spark, pipeline_dir)
        model = TreeModel(
            GBTRegressionModel.load(ensemble_dir),
            InputLayout(**{**layout, "scaler": scaler}),
            TreeSettings(**card["settings"]),
            card["partitions"],
        )
        return SavedTreeModel(model, codes, version, pipeline_dir, card["details"])

    def promote(
        self,
        name: str,
        version: int,
        mape: float,
        baseline: Moments,
        trained_before: str,
    ) -> None:
        """Promote a saved tree model to production and reset the monitoring baseline.

        ``baseline`` holds the moments of the history before ``trained_before``.
        Promoting the current production version is a no-op.
        """
        self._card(name, version)
        current = self.promotion()
        if current is None or (current.model, current.version) != (name, version):
            previous_number = current.number if current else 0
            promotion = Promotion(
                previous_number + 1, name, version, mape, baseline, trained_before
            )
            self._cards(PRODUCTION).publish(asdict(promotion), after=previous_number)

    def promotion(self) -> Promotion | None:
        """Return the latest promotion, or None if no model has been promoted."""
        card = self._cards(PRODUCTION).latest()
        return card and Promotion(**{**card, "baseline": Moments(**card["baseline"])})

    def production_baseline(self) -> Moments | None:
        """Return the production model's training data moments, or None before any promotion."""
        promotion = self.promotion()
        return promotion and promotion.baseline

    def save_seasonal(self, name: str, model: DataFrame) -> int:
        """Save a seasonal model's one-row table and record its selected orders in the model card."""
        dir_name = f"seasonal-{uuid.uuid4().hex}"
        table = StoredTable(self.spark, f"{self.folder}/{name}/{dir_name}").replace(
            model
        )
        orders = table.read().select(*ORDER_COLUMNS, "aic").first()
        return self._cards(name).publish({"files": dir_name, **orders.asDict()})

    def load_seasonal(self, name: str, version: int | None = None) -> DataFrame:
        """Load a seasonal model version, defaulting to the latest."""
        _, card = self._card(name, version)
        return StoredTable(self.spark, f"{self.folder}/{name}/{card['files']}").read()

    def _cards(self, name: str) -> DocumentLog:
        return DocumentLog(self.spark, f"{self.folder}/{name}")

    def _card(self, name: str, version: int | None) -> tuple[int, dict]:
        latest_version = self._cards(name).count()
        resolved_version = latest_version if version is None else version
        if not 1 <= resolved_version <= latest_version:
            description = "model" if version is None else f"version {version} of model"
            raise ModelNotFoundError(
                f"There is no {description} '{name}' in {self.folder}. Train it first."
            )
        return resolved_version, self._cards(name).read(resolved_version)


def load_trees(
    spark: SparkSession, workspace_dir: str | None, name: str
) -> SavedTreeModel:
    """Load a tree model's latest version from a workspace. Raise rather than train if missing."""
    if workspace_dir is None:
        raise ModelNotFoundError(f"Name the workspace that holds the model '{name}'.")
    return ModelStore.of(Workspace(spark, workspace_dir)).load_trees(name)


def _locate_model_artifacts(
    spark: SparkSession, pipeline_dir: str
) -> tuple[StoredTable, str]:
    """Return a saved pipeline's code table and ensemble directory without loading the pipeline."""
    stage_dirs = [
        f"{pipeline_dir}/stages/{name}"
        for name in subfolders(spark, f"{pipeline_dir}/stages")
    ]
    encoder_dir, *_, ensemble_dir, _clip_stage_dir = stage_dirs
    return stages.code_table(spark, encoder_dir), ensemble_dir
