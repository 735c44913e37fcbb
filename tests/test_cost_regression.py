"""Test cost-minimizing forecasts against exact solutions for small inputs."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from demandloom.operators import cost_regression
from demandloom.plans import stocking, stocking_sql
from demandloom.schemas import PANEL_KEY
from demandloom.sources.workspace import Workspace
from tests.comparing import run_sql


def compute_cost(pdf, forecast):
    error = np.asarray(forecast) - pdf.sales.to_numpy()
    row_costs = np.maximum(
        error * pdf.over_cost.to_numpy(), -error * pdf.short_cost.to_numpy()
    )
    return row_costs.sum(axis=-1)


def brute_force_min_cost(pdf, design):
    """Minimize cost over exact fits to every subset of rank(design) rows; one of them is optimal."""
    subsets = np.array(
        list(combinations(range(len(pdf)), np.linalg.matrix_rank(design)))
    )
    coefficients = np.linalg.pinv(design[subsets]) @ pdf.sales.to_numpy()[subsets, None]
    return compute_cost(pdf, coefficients[:, :, 0] @ design.T).min()


def sample(size, seed):
    rng = np.random.default_rng(seed)
    x = rng.uniform(50, 900, size).round()
    flag = (rng.random(size) < 0.3).astype(float)
    sales = (20 + 0.9 * x + 40 * flag + rng.normal(0, 30, size)).round()
    costs = {"over_cost": rng.uniform(5e3, 2e4, size), "short_cost": 4e4}
    return pd.DataFrame({"x": x, "flag": flag, "sales": sales, **costs})


def test_small_and_degenerate_groups_converge_to_optimum(spark):
    groups = {
        "plain": sample(40, 1),
        "one_row": sample(1, 2),
        "three_rows": sample(3, 3),
        "outlier": sample(30, 4).assign(
            sales=lambda pdf: pdf.sales.where(pdf.index != 3, 1e7)
        ),
        "constant_input": sample(25, 5).assign(flag=1.0),
        "dependent_inputs": sample(25, 6).assign(flag=lambda pdf: pdf.x / 3),
        "constant_sales": sample(10, 7).assign(sales=5.0),
        "free_overstock": sample(20, 8).assign(over_cost=0.0),
        "partly_free": sample(9, 9).assign(over_cost=[0.0, 0.0, 9e3] * 3),
        "all_free": sample(8, 10).assign(over_cost=0.0, short_cost=0.0),
        "large": sample(20_000, 11).assign(over_cost=1e4),
    }
    df = spark.createDataFrame(
        pd.concat(groups, names=["name"]).reset_index(0)
    ).repartition(3)
    fitted = cost_regression.fit_cost_regression(df, "name", ["x", "flag"]).collect()
    assert {row.name: row.train_rows for row in fitted} == {
        k: len(v) for k, v in groups.items()
    }
    for name, _, *coefficients in fitted:
        group = groups[name]
        design = np.column_stack([np.ones(len(group)), group.x, group.flag])
        if name == "large":
            # A shortage costs four times as much as overstock, so 80% of rows are overstocked.
            assert (design @ coefficients > group.sales).mean() == approx(
                0.8, abs=0.002
            )
        else:
            assert compute_cost(
                group, design @ coefficients
            ) <= 1.001 * brute_force_min_cost(group, design) + len(group)


def test_fit_batches_rows_into_blocks_without_data_loss(spark, monkeypatch):
    cached_dfs = []
    original_cached = cost_regression.cached
    monkeypatch.setattr(
        cost_regression,
        "cached",
        lambda df: cached_dfs.append(df) or original_cached(df),
    )
    pdf = sample(9000, 1).assign(name=["a", "b", "b"] * 3000, flag=0.1)
    fitted_df = cost_regression.fit_cost_regression(
        spark.createDataFrame(pdf).coalesce(1), "name", ["flag"]
    )
    assert {
        (row.name, row.train_rows, row.coef_flag) for row in fitted_df.collect()
    } == {("a", 3000, 0), ("b", 6000, 0)}
    assert cached_dfs[0].count() < 10


def test_rejects_too_many_groups_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cost_regression, "MAX_GROUPS", 1)
    df = spark.createDataFrame(sample(2, 1).assign(name=["a", "b"]))
    with pytest.raises(ValueError, match="at most 1 groups"):
        cost_regression.fit_cost_regression(df, "name", ["x"])


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_reported_costs_are_consistent_with_coefficients(
    request, spark, output_dir, data
):
    data_dir = request.getfixturevalue(data)
    report = stocking.cost_aware_forecasts(
        spark, data_dir, output_dir=output_dir
    ).toPandas()
    pdf = run_sql(stocking_sql.PRICED_FEATURE_ROWS, data_dir).to_pandas()
    train_pdf = pdf[(pdf.year < 2024) & pdf.sales.notna()]
    assert (
        dict(zip(report.brand, report.train_rows))
        == train_pdf.brand.value_counts().to_dict()
    )

    pdf = pdf.merge(report, on="brand")
    terms = [pdf[name].fillna(0) * pdf[f"coef_{name}"] for name in stocking.COST_INPUTS]
    pdf["forecast"] = pdf.intercept + sum(terms)
    for _, group in pdf.groupby("brand"):
        group_train = group[(group.year < 2024) & group.sales.notna()]
        reported = group.iloc[0]
        group_test = group[(group.year == 2024) & group.champion.notna()]
        forecasts = [
            group_test.forecast.clip(lower=0),
            group_test.champion,
            group_test.uplifted,
        ]
        assert reported.train_cost == approx(
            compute_cost(group_train, group_train.forecast), abs=0.01
        )
        assert reported.train_cost <= compute_cost(
            group_train, group_train.lag_12
        ) + len(group_train)
        assert [
            reported.test_rows,
            reported.test_cost,
            reported.champion_cost,
            reported.uplift_cost,
        ] == approx([len(group_test), *compute_cost(group_test, forecasts)], abs=0.01)

    output_pdf = (
        Workspace(spark, output_dir).table("cost_aware_forecasts").read().toPandas()
    )
    expected = (
        pdf[pdf.year == 2024].set_index(PANEL_KEY).forecast.clip(lower=0).to_dict()
    )
    assert output_pdf.set_index(PANEL_KEY).predicted.to_dict() == approx(
        expected, abs=1e-6
    )
