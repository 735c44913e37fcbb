"""Test jobs against hand-computed results on small tables, without the reference SQL."""

import math

import numpy as np
from pytest import approx

from demandloom.plans import (
    evaluation,
    exploration,
    preparation,
)
from tests.building import NOON, month, panel_row, series_rows, values, write_tables


def build_forecast_log(*forecasts):
    """Build log rows from (model, month offset, brand, prediction) tuples, oldest to newest."""
    return [
        (forecast_id, NOON, model, month(offset), brand, "r", predicted, None, None)
        for forecast_id, (model, offset, brand, predicted) in enumerate(forecasts)
    ]


def collect_all_columns(df):
    return values(df, *df.columns)


def test_alternating_series_decomposes_into_flat_trend_and_seasonality(spark, tmp_path):
    data_dir = write_tables(tmp_path, monthly_demand=series_rows([50, 150] * 18))
    components = values(
        exploration.seasonal_decomposition(spark, data_dir), "date", "trend", "seasonal"
    )
    assert components == [
        (month(n), approx(100) if 6 <= n < 30 else None, approx(0.5 + n % 2))
        for n in range(36)
    ]
    acf_rows = values(
        exploration.series_autocorrelation(spark, data_dir), "lag", "pairs", "acf"
    )
    assert acf_rows == [
        (k, 36 - k, approx((-1) ** k * (36 - k) / 36)) for k in range(1, 25)
    ]


def test_spike_is_scored_in_residual_standard_deviations(spark, tmp_path):
    sales = np.array([100.0] * 30 + [400] + [100] * 41)
    trend = np.convolve(sales, np.array([0.5, *[1] * 11, 0.5]) / 12, "valid")
    seasonal_index = (sales[6:-6] / trend).reshape(5, 12).mean(axis=0)
    expected = trend * np.tile(seasonal_index / seasonal_index.mean(), 5)
    z_score = (400 - expected[24]) / np.std(sales[6:-6] - expected, ddof=1)
    data_dir = write_tables(tmp_path, monthly_demand=series_rows(sales))
    assert collect_all_columns(exploration.series_anomalies(spark, data_dir)) == [
        (month(30), "A", "r", 400, approx(expected[24]), approx(z_score), "spike")
    ]


def test_nineteen_months_yield_three_month_validation_folds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, monthly_demand=series_rows([100] * 16 + [125] * 3)
    )
    train_ends = [4, 7, 10, 13, 16]
    mapes = [None, None, 0, 0, approx(20)]
    assert collect_all_columns(preparation.expanding_folds(spark, data_dir)) == [
        (fold, month(0), month(end - 1), month(end), month(end + 2), end, 3, mape)
        for fold, (end, mape) in enumerate(zip(train_ends, mapes), 1)
    ]


def test_over_and_under_forecast_costs_are_computed_separately(spark, tmp_path):
    prices = [(0, "A", 1000), (1, "A", None), (2, "A", 3000), (0, "B", 500)]
    history = [
        panel_row(month(n), brand, sales=10, price=price) for n, brand, price in prices
    ]
    log_rows = build_forecast_log(
        ("m", 0, "A", 12), ("m", 1, "A", 11), ("m", 2, "A", 7), ("m", 0, "B", -5)
    )
    catalog = [("A", "core", 1, 100, None)]
    data_dir = write_tables(
        tmp_path, monthly_demand=history, forecast_log=log_rows, brand_catalog=catalog
    )
    assert collect_all_columns(evaluation.forecast_error_cost(spark, data_dir)) == [
        ("m", "A", 3, 3, approx(2 * 15 + 30), 300, approx(360)),
        ("m", "B", 0, 10, 0, 400_000, 400_000),
    ]


def test_challenger_must_strictly_beat_champion_on_matched_rows(spark, tmp_path):
    paired_predictions = [
        (0, "A", 100, 0),
        (1, "A", 80, 90),
        (2, "A", 100, None),
        (3, "B", 110, 90),
    ]
    forecasts = [
        (model, offset, brand, predicted)
        for offset, brand, *predictions in paired_predictions
        for model, predicted in zip(("champion", "challenger"), predictions)
    ]
    recent_rows = series_rows([100] * 4, "A") + series_rows([100] * 4, "B")
    data_dir = write_tables(
        tmp_path, recent_demand=recent_rows, forecast_log=build_forecast_log(*forecasts)
    )
    assert collect_all_columns(evaluation.champion_challenger(spark, data_dir)) == [
        (None, 2, 15, 10, True),
        ("A", 1, 20, 10, True),
        ("B", 1, 10, 10, False),
    ]


def test_scaler_is_fit_only_on_data_before_test_year(spark, tmp_path):
    # The feature rows before 2024 have a lag_1 of 10 and 30, and 2024's only row has 50.
    data_dir = write_tables(
        tmp_path, monthly_demand=series_rows([10] * 12 + [30, 50, 999], start=58)
    )
    scaled_df = preparation.standardize_features(spark, data_dir)
    assert values(scaled_df, "date", "lag_1", "lag_12", "month", "year") == [
        (month(72), 3, 0, -21, 1)
    ]


def test_trend_line_is_exact_on_linear_series_with_gap(spark, tmp_path):
    history = series_rows(range(80, 201, 10), skip=[5])
    log_rows = build_forecast_log(("champion", 11, "A", 1), ("champion", 12, "A", 220))
    data_dir = write_tables(tmp_path, monthly_demand=history, forecast_log=log_rows)
    assert collect_all_columns(
        evaluation.forecast_value_added(spark, data_dir).filter("brand IS NULL")
    ) == [
        ("champion", None, 1, 20, 0, 10, 0),
        ("last_year", None, 1, 0, 120, 60, 50),
        ("trend_line", None, 1, *[approx(0, abs=1e-9)] * 3, approx(-10)),
    ]


def test_trend_line_matches_least_squares_fit_on_noisy_series_with_gaps(
    spark, tmp_path
):
    sales = (
        500 + 6 * np.arange(30) + np.random.default_rng(4).normal(0, 40, 30)
    ).astype(int)
    gaps = [3, 20, 21]
    forecast_offsets = np.arange(24, 30)
    log_rows = build_forecast_log(
        *(("champion", int(offset), "A", 600) for offset in forecast_offsets)
    )
    data_dir = write_tables(
        tmp_path, monthly_demand=series_rows(sales, skip=gaps), forecast_log=log_rows
    )

    def predict_trend(offset):
        train_offsets = np.setdiff1d(np.arange(offset), gaps)
        return np.polyval(np.polyfit(train_offsets, sales[train_offsets], 1), offset)

    errors = np.array([*map(predict_trend, forecast_offsets)]) - sales[forecast_offsets]
    result = (
        evaluation.forecast_value_added(spark, data_dir)
        .filter("method = 'trend_line'")
        .first()
    )
    assert (result.over_units, result.short_units, result.mape) == approx(
        (
            errors.clip(0).sum(),
            (-errors).clip(0).sum(),
            100 * np.abs(errors / sales[forecast_offsets]).mean(),
        )
    )
