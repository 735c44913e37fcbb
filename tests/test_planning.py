"""Test planning forecasts and their prediction intervals for future months."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from demandloom.operators.trees import TreeSettings
from demandloom.plans import calibration
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.sources.tables import ISSUED_FORECASTS
from demandloom.sources.workspace import Workspace
from tests.building import month

SEASONAL_COMPONENT = np.array([0, 5, 30, 25, 10, 0, -10, -20, -5, 0, 10, 40])


def test_prediction_intervals_are_calibrated_on_stored_backtest_errors(
    spark, small_dir, output_dir
):
    settings = TreeSettings(rounds=2, learning_rate=0.25)
    options = {"output_dir": output_dir, "horizon": 3, "settings": settings, "cuts": 1}
    forecasts = calibration.issue_bounded_forecasts(
        spark, small_dir, **options
    ).toPandas()

    history = pd.read_parquet(f"{small_dir}/monthly_demand.parquet").drop_duplicates(
        PANEL_KEY
    )
    last_year = history[history.date >= month(72)].assign(
        size=lambda pdf: pdf.sales.abs()
    )
    levels = (
        last_year.groupby(SERIES_KEY)["size"]
        .agg(["count", "mean"])
        .query("count == 12")
    )
    assert len(forecasts) == 3 * len(levels)
    workspace = Workspace(spark, output_dir)
    errors = workspace.table("planning_backtest_errors").read().toPandas()
    for horizon, group in forecasts.join(levels, on=SERIES_KEY).groupby("horizon"):
        scores = np.sort(errors.score[errors.horizon == horizon])
        conformal_quantile = scores[-(-95 * (len(scores) + 1) // 100) - 1]
        margins = (
            conformal_quantile
            * (np.sqrt((group.predicted + group["mean"]) / 2) + 2) ** 2
        )
        assert set(group.date) == {month(83 + horizon)}
        assert list(group.upper_95 - group.predicted) == approx(list(margins))
        assert list(group.predicted - group.lower_95) == approx(list(margins))

    calibration.issue_bounded_forecasts(spark, small_dir, use_saved=True, **options)
    assert workspace.table(ISSUED_FORECASTS).read().count() == len(forecasts)
