"""Test the histogram-based booster for large tables by forcing it to run on small inputs."""

import gc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import avg, col, expr, lit, nullif, pmod, xxhash64

from demandloom.kernels import histograms
from demandloom.operators import trees
from demandloom.operators.trees import TreeSettings
from demandloom.schemas import MODEL_INPUTS, PANEL_KEY
from tests.building import values

SETTINGS = TreeSettings(rounds=14, learning_rate=0.1, max_depth=4)


def create_training_examples(spark, num_rows):
    """Create synthetic rows where sales depend on a few features and one feature contains nulls."""

    def hash_mod(salt, modulus):
        return pmod(xxhash64("id", lit(salt)), lit(modulus))

    feature_cols = {
        "region": col("id").cast("string"),
        "lag_1": hash_mod(1, 1000),
        "month": hash_mod(2, 12) + 1,
        "promotion": hash_mod(3, 2),
        "price_avg": nullif(hash_mod(4, 9), lit(0)),
    }
    default_cols = dict.fromkeys(PANEL_KEY + MODEL_INPUTS, lit(0))
    df = spark.range(num_rows).withColumns(default_cols | feature_cols)
    sales = expr(
        "bigint(lag_1 * (1 + promotion / 2) + if(month > 9, 200, 0))"
    ) + hash_mod(5, 20)
    return df.withColumn("sales", sales)


@pytest.fixture
def as_large(monkeypatch):
    monkeypatch.setattr(trees, "_MOST_ROWS_FOR_SPARK_ML", 0)


def test_large_fit_runs_about_one_job_per_round_and_uses_all_rows(spark):
    df = create_training_examples(spark, 140_000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "large fit")
    try:
        model = trees.fit_trees(df, replace(SETTINGS, row_fraction=1.0))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids = sc.statusTracker().getJobIdsForGroup("large fit")
    assert SETTINGS.rounds < len(job_ids) < SETTINGS.rounds + 30
    assert model.ensemble.getNumTrees == SETTINGS.rounds
    # The mean residual is zero only if leaf values are computed from all rows.
    bias_df = model.ensemble.transform(
        df.withColumn(trees.VECTOR, model.layout.vector())
    ).agg(avg(col("sales") - col(trees.OUTPUT)))
    assert bias_df.first()[0] == pytest.approx(0, abs=1e-3)


def test_leaf_values_equal_mean_residual_of_previous_trees(spark, as_large):
    df = create_training_examples(spark, 3000)
    model = trees.fit_trees(df, replace(SETTINGS, row_fraction=1.0, min_leaf_rows=40))
    ensemble = model.ensemble.setLeafCol("leaves")
    scored = ensemble.transform(
        df.withColumn(trees.VECTOR, model.layout.vector())
    ).collect()
    sales = pd.Series([row["sales"] for row in scored])
    expected = 0
    for tree_idx, leaves in enumerate(
        np.array([row["leaves"].toArray() for row in scored]).T
    ):
        by_leaf = (sales - expected).groupby(leaves)
        assert by_leaf.size().min() >= 40 and by_leaf.ngroups <= 2**SETTINGS.max_depth
        expected += (2 * SETTINGS.learning_rate if tree_idx else 1) * by_leaf.transform(
            "mean"
        )
    assert [row[trees.OUTPUT] for row in scored] == pytest.approx(
        list(expected), abs=1e-3
    )


def test_accuracy_is_comparable_to_spark_ml_gbt(spark, monkeypatch):
    df = create_training_examples(spark, 6000)

    def compute_holdout_mae():
        model = trees.fit_trees(df.where("id < 4000"), SETTINGS)
        return model.predict(df.where("id >= 4000")).selectExpr(
            "avg(abs(sales - predicted))"
        )

    (spark_ml_mae,) = compute_holdout_mae().first()
    monkeypatch.setattr(trees, "_MOST_ROWS_FOR_SPARK_ML", 0)
    assert compute_holdout_mae().first()[0] < 1.15 * spark_ml_mae


def test_model_is_deterministic_and_supports_save_and_load(
    spark, as_large, with_settings, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "_ROWS_WORTH_A_TASK", 500)
    df = create_training_examples(spark, 3000)
    settings = replace(SETTINGS, rounds=3)
    model = trees.fit_trees(df, settings)
    expected = values(model.predict(df), "id", "predicted")
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
        refitted = trees.fit_trees(df.repartition(5), settings)
    assert values(refitted.predict(df), "id", "predicted") == expected

    model.ensemble.save(f"{tmp_path}/trees")
    reloaded = replace(model, ensemble=GBTRegressionModel.load(f"{tmp_path}/trees"))
    assert values(reloaded.predict(df), "id", "predicted") == expected
    nodes_df = spark.read.parquet(f"{tmp_path}/trees/data")
    sample_sizes = [
        count
        for (count,) in values(nodes_df.where("nodeData.id = 0"), "nodeData.rawCount")
    ]
    assert (
        sample_sizes == pytest.approx([2400] * 3, rel=0.05)
        and len(set(sample_sizes)) > 1
    )
    assert values(
        trees.importances(nodes_df, MODEL_INPUTS).where("is_top"), "feature"
    ) == [("lag_1",)]


def test_constant_target_produces_no_splits(spark, as_large):
    df = create_training_examples(spark, 500).withColumn("sales", lit(123_456_789))
    model = trees.fit_trees(df, replace(SETTINGS, rounds=2, max_depth=2))
    assert model.ensemble.totalNumNodes == 2
    assert set(values(model.predict(df), "predicted")) == {(123_456_789,)}


@pytest.mark.parametrize("row_fraction", [0.8, 1.0])
def test_builds_histograms_for_five_trees_with_two_scatter_adds(
    monkeypatch, row_fraction
):
    rng, scatter_calls = np.random.default_rng(2), []
    bins = rng.integers(0, 256, (4, 1001), np.uint8)
    residuals = rng.normal(size=1001)
    levels = [
        [(node_idx, depth, 99) for node_idx in range(2**depth)] for depth in range(4)
    ]
    partial_trees = [((7, depth), levels[:depth]) for depth in reversed(range(5))]

    def compute_histograms(tree_batch):
        block = (0, bins, residuals)
        return next(
            histograms.partial_sums([], tree_batch, [{0: 256}], row_fraction, [block])
        )

    unbatched = np.concatenate([compute_histograms([tree]) for tree in partial_trees])
    add_spy = SimpleNamespace(at=lambda *args: scatter_calls.append(np.add.at(*args)))
    monkeypatch.setattr(
        histograms, "np", SimpleNamespace(**vars(np) | {"add": add_spy})
    )
    batched = compute_histograms(partial_trees)
    assert len(scatter_calls) == 2 and np.allclose(batched, unbatched)
    if row_fraction == 1:
        leaves = np.array([8, 4, 2, 1]) @ (bins > 99)
        assert batched[:16, 0].real.sum(axis=1) == pytest.approx(
            np.bincount(leaves, residuals), abs=1e-4
        )


def test_worker_gc_does_not_rescan_library_objects_after_each_pass(
    spark, as_large, monkeypatch
):
    gc_object_count = spark.sparkContext.accumulator(0)
    partial_sums = histograms.partial_sums

    def partial_sums_spy(*args):
        gc_object_count.add(len(gc.get_objects()))
        return partial_sums(*args)

    monkeypatch.setattr(histograms, "partial_sums", partial_sums_spy)
    trees.fit_trees(
        create_training_examples(spark, 500), replace(SETTINGS, rounds=1, max_depth=2)
    )
    assert 0 < gc_object_count.value <= 2 * 10_000


def test_splits_shared_across_trees_are_evaluated_once_per_block(monkeypatch):
    rng, bitmasks = np.random.default_rng(3), []
    bins = rng.integers(0, 256, (3, 1001), np.uint8)
    residuals = rng.normal(size=1001)
    levels = [[(0, 0, 99)], [(1, 1, 30)], [(0, 1, 30), (3, 2, 200)]]
    leaf_values = rng.normal(size=8)

    def packbits_spy(*args, **kwargs):
        bitmasks.append(np.packbits(*args, **kwargs))
        return bitmasks[-1]

    monkeypatch.setattr(
        histograms, "np", SimpleNamespace(**vars(np) | {"packbits": packbits_spy})
    )
    *_, updated_residuals = histograms.corrected(
        [(levels, leaf_values)] * 4, (0, bins, residuals)
    )
    split_0, split_1, split_2 = bins > np.array([[99], [30], [200]])
    leaves = np.where(split_0, 4 + split_1 * (2 + split_2), split_1)
    assert updated_residuals == pytest.approx(residuals - 4 * leaf_values[leaves])
    assert len(bitmasks) == 3
