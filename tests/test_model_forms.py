"""Test the trend and seasonality model against OLS, and model form selection by backtest."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit
from pytest import approx

from demandloom.literals import create_local_df
from demandloom.operators import model_forms, trend_season
from demandloom.schemas import SERIES_KEY
from demandloom.session import checkpoint
from tests.building import make_panel_df, series_rows, values

SEASONAL_COMPONENT = np.array([0, -40, 90, 120, 10, -30, -60, -20, 0, 30, 50, 150])
TIME_INDEX = np.arange(84)
NOISELESS_SERIES = 1000 + 7 * TIME_INDEX + SEASONAL_COMPONENT[TIME_INDEX % 12]


def generate_arma_noise(seed, size, ar=(), ma=(), stddev=50):
    shocks = np.random.default_rng(seed).normal(0, stddev, size + 3)
    errors = np.zeros(size + 3)
    for t in range(3, size + 3):
        lag_terms = np.dot(ar, errors[t - len(ar) : t][::-1]) + np.dot(
            ma, shocks[t - len(ma) : t][::-1]
        )
        errors[t] = lag_terms + shocks[t]
    return errors[3:]


def build_lag_matrix(series, max_lag):
    return np.array(
        [np.append(np.zeros(lag), series[:-lag]) for lag in range(1, max_lag + 1)]
    )


def fit_reference_model(sales, missing_months, horizon):
    """Return AR and MA coefficients and a forecast, using OLS with one row per observed month."""
    time = np.arange(len(sales) + horizon)
    observed = np.setdiff1d(time[: len(sales)], missing_months)
    design = np.column_stack([np.eye(12)[time % 12], time])
    level = design @ np.linalg.lstsq(design[observed], sales[observed])[0]
    errors = np.zeros(len(time))
    errors[observed] = sales[observed] - level[observed]
    long_ar_design = build_lag_matrix(errors, 6).T
    shocks = (
        errors
        - long_ar_design
        @ np.linalg.lstsq(long_ar_design[observed], errors[observed])[0]
    )

    candidates = []
    for p, q in product(range(4), range(3)):
        regressors = np.reshape(
            [*build_lag_matrix(errors, p), *build_lag_matrix(shocks, q)],
            (p + q, len(time)),
        ).T[observed]
        coefs = np.linalg.lstsq(regressors, errors[observed])[0]
        roots = [*np.roots([1, *-coefs[:p]]), *np.roots([1, *coefs[p:]])]
        if all(abs(root) < 0.98 for root in roots):
            rss = ((errors[observed] - regressors @ coefs) ** 2).sum()
            candidates.append(
                (len(observed) * np.log(rss) + 2 * (p + q), coefs[:p], coefs[p:])
            )
    _, ar, ma = min(candidates, key=lambda candidate: candidate[0])

    shocks = np.zeros(len(time))
    for t in time:
        expected = sum(a * errors[t - lag] for lag, a in enumerate(ar, 1) if lag <= t)
        expected += sum(m * shocks[t - lag] for lag, m in enumerate(ma, 1) if lag <= t)
        errors[t] = errors[t] if t in observed else expected
        shocks[t] = errors[t] - expected
    return ar, ma, (level + errors)[-horizon:]


def test_aggregate_fit_matches_row_level_regression(spark):
    long_time = np.arange(1200)
    cases = {
        "white": (NOISELESS_SERIES + generate_arma_noise(1, 84), []),
        "gaps": (
            NOISELESS_SERIES + generate_arma_noise(2, 84, ar=[0.7]),
            [5, 6, 40, 82],
        ),
        "moving": (NOISELESS_SERIES + generate_arma_noise(3, 84, ma=[0.7]), []),
        "long": (
            900
            + long_time
            + SEASONAL_COMPONENT[long_time % 12]
            + generate_arma_noise(4, 1200, [0.6], [0.4]),
            [],
        ),
    }
    rows = [
        row
        for name, (y, skip) in cases.items()
        for row in series_rows(y, name, skip=skip)
    ]
    models = checkpoint(trend_season.fit_models(make_panel_df(spark, rows), ["brand"]))
    forecasts = trend_season.forecast(models, ["brand"], lit(14)).toPandas()
    for model in models.collect():
        sales, skip = cases[model.brand]
        ar, ma, expected_forecast = fit_reference_model(sales.astype(int), skip, 14)
        brand_forecast = forecasts[forecasts.brand == model.brand].sort_values(
            "horizon"
        )
        assert (model.p, model.q, model.observations) == (
            len(ar),
            len(ma),
            len(sales) - len(skip),
        )
        assert model.ar + model.ma == approx([*ar, *ma])
        assert list(brand_forecast.predicted) == approx(list(expected_forecast))
        if model.brand == "long":
            # The impulse response of the true process is 1, 1, 0.6, 0.36, ...
            margins = (
                1.96 * 50 * np.sqrt(np.cumsum(np.append(1, 0.6 ** np.arange(13)) ** 2))
            )
            assert list(brand_forecast.upper_95 - brand_forecast.predicted) == approx(
                list(margins), rel=0.07
            )


def test_fit_uses_single_shuffle(spark, capsys):
    trend_season.fit_models(
        make_panel_df(spark, series_rows(NOISELESS_SERIES)), SERIES_KEY
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_series_are_fitted_independently_without_windows(spark, plan_of):
    def fit_brands(*brands):
        noisy = {
            brand: NOISELESS_SERIES + generate_arma_noise(len(brand), 84, ar=[0.6])
            for brand in brands
        }
        rows = [
            row
            for brand, y in noisy.items()
            for row in series_rows(y[: 20 * len(brand)], brand)
        ]
        return trend_season.fit_models(
            make_panel_df(spark, rows).coalesce(1), SERIES_KEY
        )

    models = fit_brands("a", "bbb", "cccc")
    assert "Window" not in plan_of(models)
    (batched,), (isolated,) = (
        models.where("observations = 60").collect(),
        fit_brands("bbb").collect(),
    )
    assert (
        batched.ar + batched.ma + batched.state.errors + batched.state.shocks
        == approx(
            isolated.ar + isolated.ma + isolated.state.errors + isolated.state.shocks
        )
    )


def test_fitting_both_forms_reads_panel_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    panel = make_panel_df(spark, series_rows(NOISELESS_SERIES))
    model_specs = panel.select(*SERIES_KEY).distinct().withColumn("differences", lit(0))
    model_specs = model_specs.withColumn("form", explode(lit(list(model_forms.FORMS))))
    models = model_forms.fit_model_forms(
        panel.mapInArrow(count_rows, panel.schema), model_specs, (0, 0, 0, 0)
    )
    assert sorted(row.form for row in models.collect()) == sorted(model_forms.FORMS)
    assert rows_read.value == len(NOISELESS_SERIES)


def test_selection_defaults_to_trend_season_on_ties_and_undefined_errors(spark):
    cases = {
        "lower": (10, 9, 8),
        "higher": (10, 8, 9),
        "tie": (10, 9, 11),
        "zero": (0, 0, 9),
    }
    rows = [
        (name, "r", form, sales, float(predicted))
        for name, (sales, *predictions) in cases.items()
        for form, predicted in zip(model_forms.FORMS, predictions)
    ]
    schema = "brand string, region string, form string, sales bigint, predicted double"
    backtests = create_local_df(spark, rows, schema)
    selected = dict(values(model_forms.select_model_forms(backtests), "brand", "form"))
    assert selected == {**dict.fromkeys(cases, "trend_season"), "lower": "differenced"}


def build_edge_case_series(test_year_factor):
    factor = np.where(TIME_INDEX >= 72, test_year_factor, 1)
    random_walk = (
        5000
        + np.random.default_rng(3).normal(0, 200, 84).cumsum()
        + SEASONAL_COMPONENT[TIME_INDEX % 12]
    )
    return [
        *series_rows(NOISELESS_SERIES * factor, "clean"),
        *series_rows(random_walk * factor, "walk"),
        *series_rows([0] * 72, "zero"),
        *series_rows(NOISELESS_SERIES * factor, "no_march", skip=range(2, 84, 12)),
        *series_rows(NOISELESS_SERIES * factor, "paused", skip=range(36, 71)),
        *series_rows(NOISELESS_SERIES * factor, "short", skip=range(25)),
        *series_rows(NOISELESS_SERIES[:71], "closed"),
    ]
