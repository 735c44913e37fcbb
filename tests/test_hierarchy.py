"""Test hierarchical forecast reconciliation against a dense least-squares solution."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from demandloom.literals import create_local_df
from demandloom.operators import hierarchy, joins
from tests.building import month, values


def solve_dense_reconciliation(nodes_pdf):
    """Reconcile one month with the full summing matrix; return per-node totals and series counts."""
    series = nodes_pdf.dropna(subset=["brand", "region"])
    summing_matrix = np.array(
        [
            (pd.isna(brand) | (series.brand == brand))
            & (pd.isna(region) | (series.region == region))
            for brand, region in zip(nodes_pdf.brand, nodes_pdf.region)
        ]
    )
    weights = summing_matrix.sum(axis=1) ** -0.5
    solution = np.linalg.lstsq(
        summing_matrix * weights[:, None], nodes_pdf.base * weights
    )[0]
    return summing_matrix @ np.maximum(solution, 0), summing_matrix.sum(axis=1)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_reconciles_incoherent_forecasts_in_sparse_hierarchy(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    series = [*product("AB", "rs"), ("B", "t"), ("C", "t"), ("C", "u"), ("D", "island")]
    keys = [
        *series,
        *product("ABCD", [None]),
        *product([None], [*"rstu", "island"]),
        (None, None),
    ]
    base_forecasts = [0, *np.random.default_rng(2).uniform(0, 100, len(keys))[1:]]
    rows = [(month(0), *key, float(base)) for key, base in zip(keys, base_forecasts)]
    nodes_df = create_local_df(
        spark, rows, "date date, brand string, region string, base double"
    )
    actual = hierarchy.reconcile(nodes_df, tolerance=1e-3).collect()
    expected = solve_dense_reconciliation(nodes_df.toPandas())[0]
    assert 0 in expected
    assert {row[1:3]: row.reconciled for row in actual} == approx(
        dict(zip(series, expected)), abs=1e-3
    )
