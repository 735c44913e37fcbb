"""Test tree model training, persistence, tuning and promotion on models that train in seconds."""

import logging
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from demandloom.exceptions import ModelNotFoundError, EmptyTrainingSetError
from demandloom.literals import create_local_df
from demandloom.operators import trees
from demandloom.operators.splits import YearSplit
from demandloom.operators.trees import TREE_MODELS, TreeSettings
from demandloom.plans import (
    evaluation,
    preparation,
    preparation_sql,
    training,
)
from demandloom.schemas import MODEL_INPUTS, PANEL_KEY
from demandloom.sources.models import ModelStore, read_dictionaries
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace
from tests.building import (
    FAST_SETTINGS,
    FAST_MODELS,
    month,
    series_rows,
    values,
    write_tables,
)
from tests.comparing import run_sql

STUMP_SETTINGS = TreeSettings(rounds=1, max_depth=1)
SMALL_MODEL_SETTINGS = TreeSettings(rounds=2, max_depth=3)


@pytest.fixture(scope="module")
def labelled(small_dir):
    return (
        run_sql(preparation_sql.FEATURE_TABLE, small_dir)
        .to_pandas()
        .dropna(subset="sales")
    )


def test_default_models_have_expected_hyperparameters():
    common_params = dict(
        rounds=300, learning_rate=0.05, max_depth=5, input_fraction=0.8, seed=42
    )
    assert TREE_MODELS == {
        "trees_a": TreeSettings(**common_params, row_fraction=0.8, min_leaf_rows=1),
        "trees_b": TreeSettings(**common_params, row_fraction=1.0, min_leaf_rows=20),
    }


def test_both_models_beat_seasonal_naive_baseline_on_full_test_set(
    spark, trained, labelled
):
    workspace_dir, predictions_df = trained
    test_pdf = labelled[labelled["year"] == 2024]
    published_metrics = (
        Workspace(spark, workspace_dir).documents("tree_metrics").latest()
    )
    predictions_by_model = predictions_df.toPandas().groupby("model")
    for record, (name, scored_pdf) in zip(
        published_metrics, predictions_by_model, strict=True
    ):
        scored_pdf = scored_pdf.merge(
            test_pdf[[*PANEL_KEY, "sales", "lag_12"]], validate="1:1"
        )
        mae = (scored_pdf["sales"] - scored_pdf["predicted"]).abs().mean()
        assert len(scored_pdf) == len(test_pdf) and (scored_pdf["predicted"] >= 0).all()
        assert mae < (scored_pdf["sales"] - scored_pdf["lag_12"]).abs().mean()
        assert (record["model"], record["MAE"]) == (name, round(mae, 1))


@pytest.mark.parametrize("name", FAST_MODELS)
def test_reloaded_model_reproduces_predictions(spark, trained, labelled, name):
    workspace_dir, predictions_df = trained
    workspace = Workspace(spark, workspace_dir)
    artifact = ModelStore.of(workspace).load_trees(name)
    assert (artifact.model.settings, artifact.model.layout.names) == (
        FAST_MODELS[name],
        MODEL_INPUTS,
    )
    assert artifact.model.ensemble.getNumTrees == FAST_SETTINGS.rounds
    test_df = workspace.table("features", "year").read([2024]).dropna(subset="sales")
    expected = values(
        predictions_df.where(F.col("model") == name), *PANEL_KEY, "predicted"
    )
    assert values(artifact.model.predict(test_df), *PANEL_KEY, "predicted") == expected
    histograms_df = workspace.table("tree_residual_histograms").read()
    histogram = values(histograms_df.where(F.col("model") == name), "bin", "pairs")
    assert len(histogram) == 40 and sum(count for _, count in histogram) == len(
        expected
    )


def test_new_predictions_can_be_evaluated_without_forecast_log(spark, trained):
    workspace_dir, predictions_df = trained
    market_df = evaluation.market_forecast_vs_actual(
        spark, "unused", trained_dir=workspace_dir
    )
    assert values(market_df.where("is_worst"), "model") == [("trees_a",), ("trees_b",)]
    q4_pdf = predictions_df.where(
        "model = 'trees_a' AND month(date) > 9 AND sales <> 0"
    ).toPandas()
    mape = 100 * (1 - q4_pdf["predicted"] / q4_pdf["sales"]).abs().mean()
    trend_df = evaluation.quarterly_health_trend(
        spark, "unused", trained_dir=workspace_dir
    )
    expected = [("2024Q4", pytest.approx(mape)), ("2025Q1", pytest.approx(1.08 * mape))]
    assert values(trend_df, "quarter_label", "mape")[3:5] == expected


def test_feature_importances_sum_to_one_and_lagged_sales_rank_first(
    spark, small_dir, trained
):
    pdf = training.tree_feature_importance(
        spark, small_dir, model_dir=trained[0]
    ).toPandas()
    assert sorted(pdf["feature"]) == sorted(MODEL_INPUTS)
    assert pdf.sort_values(["importance", "feature"])["sort_order"].tolist() == list(
        range(1, 18)
    )
    assert pdf["importance"].sum() == pytest.approx(1) and pdf["importance"].min() >= 0
    lagged_sales_pdf = pdf[pdf["feature"].str.match("lag|rolling_mean")]
    assert lagged_sales_pdf["importance"].sum() > 0.4
    assert lagged_sales_pdf["is_top"].sum() == pdf["is_top"].sum() == 1


def test_predictions_are_invariant_to_test_labels_and_feature_scaling(spark, tmp_path):
    seasonal_pattern = 20 + np.arange(72) % 12

    def train_and_predict_january(name, test_year_sales, scaled):
        rows = [
            row
            for level in range(1, 9)
            for row in series_rows(
                [*(level * seasonal_pattern), *test_year_sales], str(level)
            )
        ]
        data_dir = write_tables(tmp_path / name, monthly_demand=rows)
        output_dir = f"{tmp_path}/{name}-out"
        training.train_tree_models(
            spark,
            data_dir,
            output_dir=output_dir,
            models={"m": SMALL_MODEL_SETTINGS},
            scaled=scaled,
        )
        workspace = Workspace(spark, output_dir)
        model = ModelStore.of(workspace).load_trees("m").model
        assert (model.layout.scaler is not None) == scaled
        january_df = workspace.table("features").read().where("date = '2024-01-01'")
        return values(model.predict(january_df), "brand", "predicted")

    assert train_and_predict_january(
        "plain", [5] * 12, scaled=False
    ) == train_and_predict_january("other", [9000] * 12, scaled=True)


def test_train_and_compare_ranks_models_and_publishes_metrics(
    spark, small_dir, output_dir, caplog
):
    models = {
        "trees_a": SMALL_MODEL_SETTINGS,
        "trees_b": STUMP_SETTINGS,
        "broken": replace(SMALL_MODEL_SETTINGS, max_depth=-1),
    }
    with caplog.at_level(logging.INFO, "demandloom"):
        ranked_df = training.train_and_compare_models(
            spark, small_dir, output_dir=output_dir, models=models
        )
    assert values(ranked_df, "model", "grain", "is_best", "best_in_grain") == [
        ("market_arima", "market", True, True),
        ("trees_a", "series", False, True),
        ("trees_b", "series", False, False),
    ]
    workspace = Workspace(spark, output_dir)
    published_metrics = [
        tuple(record.values()) for record in workspace.documents("metrics").latest()
    ]
    assert published_metrics == values(ranked_df, "model", "mae", "rmse", "mape")
    assert all(ModelStore.of(workspace).has(name) for name, *_ in published_metrics)
    reloaded_df = evaluation.compare_saved_metrics(
        spark, "unused", metrics_dir=f"{output_dir}/metrics"
    )
    assert values(reloaded_df, "model", "mae", "rmse", "mape") == published_metrics
    assert (
        "Model broken is unavailable" in caplog.text
        and caplog.text.count("(best)") == 1
    )


def test_training_is_independent_of_cluster_parallelism(spark, trained, monkeypatch):
    features_df = Workspace(spark, trained[0]).table("features").read()
    monkeypatch.setattr(trees, "_ROWS_WORTH_A_TASK", 500)

    def fit_and_predict(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = trees.fit_trees(
            features_df.repartition(parallelism),
            replace(SMALL_MODEL_SETTINGS, rounds=4),
        )
        assert model.partitions == 3
        return [
            row[-1]
            for row in values(model.predict(features_df), *PANEL_KEY, "predicted")
        ]

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(16), rel=1e-12)


def test_feature_importances_match_hand_computed_values(spark, trained, tmp_path):
    # The first tree splits on lag_1 (gain 4 * 20**2), the second on promotion (gain 4 * 10**2).
    rows = [
        (lag, promotion, 40 * lag + 20 * promotion)
        for lag in (0, 1)
        for promotion in (0, 1)
    ]
    train_df = create_local_df(spark, rows, "lag_1 int, promotion int, sales int")
    constant_cols = [
        name for name in PANEL_KEY + MODEL_INPUTS if name not in train_df.columns
    ]
    train_df = train_df.withColumns(dict.fromkeys(constant_cols, lit(0)))
    model = trees.fit_trees(
        train_df,
        replace(STUMP_SETTINGS, rounds=2, row_fraction=1.0, input_fraction=1.0),
    )
    codes = Workspace(spark, trained[0]).table("category_codes")
    importances_df = (
        ModelStore(spark, str(tmp_path)).save_trees("m", model, codes).importances()
    )
    expected = [("lag_1", pytest.approx(0.8)), ("promotion", pytest.approx(0.2))]
    assert (
        values(importances_df.where("importance > 0"), "feature", "importance")
        == expected
    )

    no_split_model = trees.fit_trees(
        train_df.withColumn("sales", lit(3)), STUMP_SETTINGS
    )
    importances_df = (
        ModelStore(spark, str(tmp_path))
        .save_trees("m", no_split_model, codes)
        .importances()
    )
    assert values(importances_df, "importance", "is_top") == [(0, True)] * len(
        MODEL_INPUTS
    )


def test_training_can_use_the_extended_feature_table(spark, small_dir, trained_dir):
    new_features_df = preparation.extend_feature_table(
        spark, small_dir, output_dir=trained_dir
    )
    job_kwargs = {"split": YearSplit(2024, 2025), "models": {"m": STUMP_SETTINGS}}
    predictions_df = training.train_tree_models(
        spark, "unused", output_dir=trained_dir, **job_kwargs
    )
    expected_df = new_features_df.where("year = 2025 AND sales IS NOT NULL")
    assert values(predictions_df, *PANEL_KEY) == values(expected_df, *PANEL_KEY) != []


def test_training_raises_on_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, monthly_demand=series_rows([1] * 12))
    with pytest.raises(EmptyTrainingSetError):
        training.train_tree_models(spark, data_dir)


def test_recursive_forecasts_match_iterative_reference(spark, awkward_dir, trained):
    artifact = ModelStore.of(Workspace(spark, trained[0])).load_trees("trees_a")
    codes = {
        (row["category"], row["value"]): row["code"]
        for row in artifact.codes.read().collect()
    }
    panel_df = Tables(spark, awkward_dir).history().where("date < '2025-01-01'")
    last_year_pdf = (
        panel_df.where("date >= '2024-01-01' AND sales IS NOT NULL")
        .orderBy("date")
        .toPandas()
    )

    expected = {}
    for (brand, region), series_pdf in last_year_pdf.groupby(["brand", "region"]):
        sales, latest_row = series_pdf["sales"].tolist(), series_pdf.iloc[-1]
        encoded = [
            codes.get((col, latest_row[col]), -1)
            for col in ("brand", "region", "competitor_discount")
        ]
        price = np.nan_to_num(
            latest_row["price_avg"], nan=artifact.model.layout.means[3]
        )
        for step in range(1, 6) if len(series_pdf) == 12 else ():
            calendar = [step in (3, 4), step, (step + 2) // 3, 2025, 0, step <= 3]
            lags = [
                sales[-1],
                sales[-3],
                sales[-12],
                np.mean(sales[-3:]),
                np.mean(sales[-6:]),
            ]
            features = Vectors.dense(
                [*encoded, price, 0, *calendar, *lags, np.std(sales[-3:], ddof=1)]
            )
            sales.append(max(artifact.model.ensemble.predict(features), 0))
            expected[brand, region, step, month(step - 1, 2025)] = sales[-1]
    forecasts_df = trees.forecast_recursively(
        artifact.model, panel_df, read_dictionaries(artifact.codes), 5
    )
    assert {
        row[:4]: row["predicted"] for row in forecasts_df.collect()
    } == pytest.approx(expected)


def test_recursive_forecasts_stay_close_to_last_year(spark, small_dir):
    forecasts_pdf = training.recursive_tree_forecast(
        spark, small_dir, settings=FAST_SETTINGS
    ).toPandas()
    query = """
        SELECT brand, region, sum(sales) FILTER (month(date) <= 6)::DOUBLE AS earlier
        FROM (SELECT DISTINCT * FROM monthly_demand) WHERE year(date) = 2024
        GROUP BY ALL HAVING count(sales) = 12"""
    active_series_pdf = run_sql(query, small_dir).to_pandas()
    totals_pdf = (
        forecasts_pdf.groupby(["brand", "region"], as_index=False)["predicted"]
        .sum()
        .merge(active_series_pdf)
    )
    assert len(forecasts_pdf) == 6 * len(totals_pdf) == 6 * len(active_series_pdf)
    assert totals_pdf["predicted"].corr(totals_pdf["earlier"]) > 0.9
    assert totals_pdf["predicted"].sum() == pytest.approx(
        totals_pdf["earlier"].sum(), rel=0.1
    )


def test_tuning_uses_rolling_origin_folds_and_saves_best_settings(
    spark, small_dir, output_dir, labelled
):
    trials = training.tune_trees_rolling_origin(
        spark,
        small_dir,
        output_dir=output_dir,
        candidates=[STUMP_SETTINGS, SMALL_MODEL_SETTINGS],
    ).collect()
    tuning_pdf = labelled[labelled["year"] < 2024]
    dates = sorted(set(tuning_pdf["date"]))
    fold_size = len(dates) // 6
    expected = [
        (*settings, fold) for settings in ((1, 1), (2, 3)) for fold in range(1, 6)
    ]
    assert sorted(trial[:3] for trial in trials) == expected
    for trial in trials:
        split_index = len(dates) - (6 - trial["fold"]) * fold_size
        train_pdf = tuning_pdf[tuning_pdf["date"] < dates[split_index]]
        val_pdf = tuning_pdf[
            tuning_pdf["date"].isin(dates[split_index : split_index + fold_size])
        ]
        assert trial[3:6] == (dates[split_index], len(train_pdf), len(val_pdf))
        assert (
            trial["mae"] < (val_pdf["sales"] - train_pdf["sales"].mean()).abs().mean()
        )
        assert trial["is_chosen"] == (
            trial["max_depth"] == SMALL_MODEL_SETTINGS.max_depth
        )
    assert Workspace(spark, output_dir).documents("chosen_settings").latest() == asdict(
        SMALL_MODEL_SETTINGS
    )


def build_constant_series(num_months, factor=1, start=0):
    return [
        row
        for level in range(100, 140, 10)
        for row in series_rows(
            [level * factor] * num_months, f"brand {level}", start=start
        )
    ]


@pytest.fixture
def incumbent(spark, tmp_path, output_dir):
    """Train the live model on constant sales and return the data directory and model store."""
    data_dir = write_tables(tmp_path / "data", monthly_demand=build_constant_series(84))
    training.train_tree_models(
        spark, data_dir, output_dir=output_dir, models={"trees_a": SMALL_MODEL_SETTINGS}
    )
    return data_dir, ModelStore.of(Workspace(spark, output_dir))


def test_unknown_version_cannot_be_loaded_or_promoted(spark, trained):
    store = ModelStore.of(Workspace(spark, trained[0]))
    with pytest.raises(ModelNotFoundError, match="version 2 of model 'trees_a'"):
        store.load_trees("trees_a", 2)
    with pytest.raises(ModelNotFoundError):
        store.promote("trees_a", 2, 1.0, None, "2024-01-01")
