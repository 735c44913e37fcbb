"""Test tree models as Spark ML pipelines, and retraining on corrected data."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from demandloom.operators import stages, trees
from demandloom.operators.encoding import CODE_COLUMNS
from demandloom.operators.moments import Moments
from demandloom.operators.trees import TreeSettings
from demandloom.plans import preparation, training
from demandloom.schemas import MODEL_INPUTS
from demandloom.sources.models import load_trees
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace
from tests.building import month, series_rows, values, write_tables
from tests.comparing import assert_same_rows

SINGLE_TREE_SETTINGS = TreeSettings(
    rounds=1, max_depth=4, row_fraction=1.0, input_fraction=1.0
)


@pytest.mark.parametrize("scaled", [False, True])
def test_reloaded_pipeline_matches_direct_fit(spark, small_dir, tmp_path, scaled):
    features_df = preparation.build_feature_table(spark, small_dir)
    train_df = features_df.withColumn("price_avg", lit(None).cast("bigint")).drop(
        *CODE_COLUMNS.values()
    )
    stages.build_tree_pipeline(SINGLE_TREE_SETTINGS, scaled).save(
        f"{tmp_path}/unfitted"
    )
    Pipeline.load(f"{tmp_path}/unfitted").fit(train_df).save(f"{tmp_path}/fitted")
    pipeline_model = PipelineModel.load(f"{tmp_path}/fitted")

    encoded_df = pipeline_model.stages[0].transform(train_df)
    scaler = Moments.fit(encoded_df, MODEL_INPUTS) if scaled else None
    direct_model = trees.fit_trees(encoded_df, SINGLE_TREE_SETTINGS, scaler)
    expected = direct_model.predict(encoded_df).toArrow()
    assert_same_rows(pipeline_model.transform(train_df), expected)
    assert_same_rows(
        stages.to_pipeline_model(
            direct_model, pipeline_model.stages[0].codes
        ).transform(train_df),
        expected,
    )
    unseen_brand_row = pipeline_model.transform(
        train_df.limit(1).withColumn("brand", lit("new"))
    ).first()
    assert unseen_brand_row.brand_code == -1 and unseen_brand_row.predicted >= 0


def test_features_are_rebuilt_only_when_history_changes(spark, tmp_path, output_dir):
    features = Workspace(spark, output_dir).table("features")
    for name, level, expected_version in [
        ("first", 100, 1),
        ("moved", 100, 1),
        ("corrected", 250, 2),
    ]:
        data_dir = write_tables(
            tmp_path / name, monthly_demand=series_rows([level] * 14)
        )
        table, _ = preparation.get_or_build_features(
            Workspace(spark, output_dir), Tables(spark, data_dir)
        )
        assert (
            values(table.read(), "lag_12") == [(level,)] * 2
            and features.at().version == expected_version
        )


def test_changed_forecast_is_issued_with_higher_id(spark, tmp_path, output_dir):
    for level in (100, 250):
        history = series_rows([level] * 14)
        data_dir = write_tables(
            tmp_path / str(level), monthly_demand=history, brand_catalog=[]
        )
        options = {
            "output_dir": output_dir,
            "horizon": 3,
            "settings": SINGLE_TREE_SETTINGS,
        }
        forecasts = training.issue_series_forecasts(spark, data_dir, **options)
        assert values(forecasts, "predicted") == [(level,)] * 3
    log = Tables(spark, output_dir).raw("forecast_log")
    assert values(log, "forecast_id", "predicted") == list(
        enumerate([100] * 3 + [250] * 3, 1)
    )
