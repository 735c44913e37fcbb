"""Test detection of injected brand- and region-wide level shifts, and their p-value bounds."""

from collections import Counter
from math import comb

import numpy as np
from pytest import approx

from demandloom.plans import exploration
from tests.building import month, series_rows, write_tables


def exact_hypergeometric_tail(successes, draws, total_successes, population):
    outcome_counts = (
        comb(total_successes, k) * comb(population - total_successes, draws - k)
        for k in range(successes, draws + 1)
    )
    return sum(outcome_counts) / comb(population, draws)


def test_flags_brand_and_region_shifts_but_not_single_series_shift(spark, tmp_path):
    rows, time = [], np.arange(22)
    for brand in range(10):
        for region in range(12):
            level = (
                1000
                + 300 * (brand == 2) * (time >= 7)
                - 200 * (region == 5) * (time >= 15)
            )
            level += 400 * ((brand, region) == (7, 7)) * (time >= 10)
            rows += series_rows(level, f"b{brand}", f"r{region}")
    data_dir = write_tables(tmp_path, monthly_demand=[], recent_demand=rows * 2)
    shifts = exploration.shared_level_shifts(spark, data_dir).collect()

    assert sorted(row[:8] for row in shifts if row.is_shared) == [
        ("brand", "b2", month(6), "up", 12, 12, approx(3600), approx(1.2)),
        ("region", "r5", month(15), "down", 10, 10, approx(-2000), approx(10 / 12)),
    ]
    isolated_shifts = sorted(
        (row.name, row.shifted) for row in shifts if row.quarter_start == month(9)
    )
    assert isolated_shifts == [("b7", 1), ("r7", 1)]
    shift_counts_by_quarter = {month(6): 12, month(9): 1, month(15): 10}
    for row in shifts:
        p_value = exact_hypergeometric_tail(
            row.shifted, row.series, shift_counts_by_quarter[row.quarter_start], 120
        )
        assert p_value <= row.p_bound <= 1


def test_edge_case_shifts_are_counted_once_per_brand_and_region(spark, awkward_dir):
    expected = Counter()
    for change_point in exploration.series_change_points(spark, awkward_dir).collect():
        if change_point.level_shift:
            quarter = change_point.date_from.replace(
                month=(change_point.date_from.month - 1) // 3 * 3 + 1
            )
            direction = "up" if change_point.level_shift > 0 else "down"
            expected.update(
                (key, change_point[key], quarter, direction)
                for key in ("brand", "region")
            )
    shifts = exploration.shared_level_shifts(spark, awkward_dir).collect()
    assert sorted((row[:4], row.shifted) for row in shifts) == sorted(expected.items())


def test_empty_input_returns_no_shifts(spark, empty_dir):
    assert exploration.shared_level_shifts(spark, empty_dir).isEmpty()
