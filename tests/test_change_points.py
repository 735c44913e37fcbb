"""Test change point detection against brute force and on seasonal data with known level shifts."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from demandloom.kernels import segments
from demandloom.plans import exploration, exploration_sql
from tests.building import month, series_rows, values, write_tables
from tests.comparing import run_sql


def enumerate_segmentations(size, min_length, start=0):
    yield [start]
    for split in range(start + min_length, size - min_length + 1):
        yield from (
            [start, *rest] for rest in enumerate_segmentations(size, min_length, split)
        )


def total(series, starts, penalty):
    parts = (series[start:end] for start, end in pairwise([*starts, len(series)]))
    return sum(len(part) * part.var() for part in parts) + penalty * (len(starts) - 1)


def brute_force_segment_starts(series, penalty, min_length):
    candidates = enumerate_segmentations(len(series), min_length)
    scored = [(total(series, starts, penalty), starts) for starts in candidates]
    optimal = [starts for cost, starts in scored if cost <= min(scored)[0] * (1 + 1e-9)]
    return min(optimal, key=lambda starts: (len(starts), starts))


def run_segment_search(batch, penalty, min_length):
    constants = (
        pd.Series([constant] * len(batch)) for constant in (penalty, min_length)
    )
    return list(segments.cheapest_starts(pd.Series(batch), *constants))


@settings(deadline=None, max_examples=60)
@given(
    batch=st.lists(
        st.lists(st.sampled_from([0, 1, 4]), min_size=1, max_size=13), min_size=1
    ),
    penalty=st.sampled_from([0.5, 1.0, 4.0]),
    shortest=st.integers(2, 3),
)
def test_change_points_match_brute_force(batch, penalty, shortest):
    batch = [np.array(series, float) for series in batch]
    assert run_segment_search(batch, penalty, shortest) == [
        brute_force_segment_starts(y, penalty, shortest) for y in batch
    ]


def test_tie_break_prefers_fewer_then_earlier_change_points():
    assert run_segment_search([np.array([0.0, 0, 2, 2])], 4.0, 2) == [[0]]
    assert run_segment_search([np.array([0.0, 0, 2, 2]) + 1e12], 3.999, 2) == [[0, 2]]
    assert run_segment_search([np.array([0.0, 0, 5, 10, 10])], 1.0, 2) == [[0, 2]]


def test_detects_injected_level_shifts_despite_seasonality(spark, tmp_path):
    seasonality = np.tile([0.5, 0.7, 1.6, 1.4, 1, 0.9, 0.8, 0.9, 1, 1, 0.7, 1.5], 8)[
        :90
    ]
    noise = np.random.default_rng(1).normal(1, 0.02, 90)
    shifted = np.repeat([1000, 1400, 900], [40, 44, 6]) * seasonality * noise
    history = series_rows(shifted[:84], "shifted") + series_rows(
        1000 * seasonality[:84], "steady"
    )
    history += series_rows([1] * 5 + [50] * 6 + [None], "short")
    recent = series_rows([10**6, *shifted[84:]], "shifted", start=83)
    recent += series_rows([50], "short", start=11)
    data_dir = write_tables(tmp_path, monthly_demand=history * 2, recent_demand=recent)
    segments_df = exploration.series_change_points(spark, data_dir)
    assert values(
        segments_df, "brand", "segment_no", "date_from", "date_to", "level_shift"
    ) == [
        ("shifted", 1, month(0), month(39), None),
        ("shifted", 2, month(40), month(83), approx(400, abs=30)),
        ("shifted", 3, month(84), month(89), approx(-500, abs=30)),
        ("short", 1, month(0), month(10), None),
        ("steady", 1, month(0), month(83), None),
    ]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_segmentation_cost_matches_dynamic_programming_optimum(request, spark, data):
    data_dir = request.getfixturevalue(data)
    input_pdf = (
        run_sql(exploration_sql.DESEASONALIZED_VALUES, data_dir)
        .to_pandas()
        .sort_values("date")
    )
    actual = (
        exploration.series_change_points(spark, data_dir)
        .toPandas()
        .sort_values("segment_no")
    )
    assert actual.observations.sum() == len(input_pdf)
    for (brand, region), group in input_pdf.groupby(["brand", "region"]):
        y, segments_pdf = (
            group.value.to_numpy(),
            actual[(actual.brand == brand) & (actual.region == region)],
        )
        starts = list(segments_pdf.observations.cumsum() - segments_pdf.observations)
        assert list(segments_pdf.date_from) == list(group.date.iloc[starts])
        assert list(segments_pdf.level) == approx(
            [part.mean() for part in np.split(y, starts[1:])]
        )
        if len(y) < 12:
            assert starts == [0]
            continue
        penalty = 3 * math.log(len(y)) * max((np.diff(y) ** 2).mean() / 2, 1)
        min_cost = {0: -penalty}
        for end in range(6, len(y) + 1):
            candidates = (start for start in min_cost if start <= end - 6)
            min_cost[end] = penalty + min(
                min_cost[i] + (end - i) * y[i:end].var() for i in candidates
            )
        assert segments_pdf.observations.min() >= 6
        assert total(y, starts, penalty) == approx(min_cost[len(y)], rel=1e-8, abs=1e-6)
