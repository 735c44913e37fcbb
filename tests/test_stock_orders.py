"""Test order quantities against a brute-force multiplier search and check for data leakage."""

import math

import numpy as np
import pytest
from pytest import approx

from demandloom.literals import create_local_df
from demandloom.operators.stock_orders import OrderPolicy, plan_orders
from tests.building import month

SCHEMA = (
    "date date, brand string, region string, predicted double, sales bigint, "
    "over_cost double, short_cost double"
)


def compute_order_cost(row, units):
    *_, sales, over_cost, short_cost = row
    return max((units - sales) * over_cost, (sales - units) * short_cost)


def test_order_uses_lowest_cost_multiplier_from_lookback_window(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            month(t),
            brand,
            region,
            rng.uniform(80, 120),
            int(rng.integers(60, 140)),
            2.0,
            margin,
        )
        for t in range(8)
        for brand, margin in (("dear", 9.0), ("cheap", 0.5))
        for region in "abc"
    ]
    missing_actual = (month(8), "dear", "a", 100.5, None, 2.0, 9.0)
    zero_forecast, null_forecast = (
        (month(3), "dear", *fields, 50, 2.0, 9.0)
        for fields in (("y", 0.0), ("z", None))
    )
    pairs_df = create_local_df(
        spark, [*rows, missing_actual, zero_forecast, null_forecast], SCHEMA
    )
    policy = OrderPolicy(window_months=3, lead_months=2, min_pairs=4)
    orders = {row[:3]: row for row in plan_orders(pairs_df, pairs_df, policy).collect()}

    assert len(orders) == len(rows) + 2
    for row in (*rows, missing_actual, zero_forecast):
        order, window = orders[row[:3]], [
            month(row[0].month - 1 - lag) for lag in (2, 3, 4)
        ]
        history = [pair for pair in rows if pair[1] == row[1] and pair[0] in window]
        multipliers = (
            [pair[4] / pair[3] for pair in history] if len(history) >= 4 else [1]
        )
        _, best_multiplier = min(
            (sum(compute_order_cost(pair, pair[3] * m) for pair in history), m)
            for m in multipliers
        )
        assert (order.evidence_pairs, order.multiplier) == (
            len(history),
            approx(best_multiplier),
        )
        assert order.order_units == math.ceil(row[3] * best_multiplier)
        expected_costs = (
            (None, None)
            if row is missing_actual
            else (compute_order_cost(row, row[3]), compute_order_cost(row, order[6]))
        )
        assert (order.forecast_cost, order.order_cost) == approx(expected_costs)


def test_order_policy_rejects_zero_lead_time():
    with pytest.raises(ValueError, match="before their own"):
        OrderPolicy(lead_months=0)
