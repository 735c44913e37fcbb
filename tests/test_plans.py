"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from demandloom.literals import create_local_df
from demandloom.operators import encoding, features, joins
from demandloom.operators.panel import PanelFilter
from demandloom.plans import dashboard, evaluation, exploration, preparation
from demandloom.sources.tables import Tables


@pytest.fixture
def as_if_large(with_settings):
    """Disable automatic broadcast joins to simulate large tables."""
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    panel_filter = PanelFilter(["a", "b"], ["r"], 2020, 2021)
    plan = plan_of(
        dashboard.brand_monthly_trend(spark, small_dir, selection=panel_filter)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    date_predicates = [
        "GreaterThanOrEqual(date,2020-01-01)",
        "LessThan(date,2022-01-01)",
    ]
    for predicate in ("In(brand", "EqualTo(region", *date_predicates):
        assert predicate in pushed_filters
    assert (
        "ReadSchema: struct<date:date,brand:string,region:string,sales:bigint>" in plan
    )


def test_all_lags_share_one_window(spark, small_dir, plan_of):
    codes = create_local_df(spark, [("a", 0)], "value string, code int")
    dictionaries = dict.fromkeys(encoding.CODE_COLUMNS, codes)
    plan = plan_of(
        features.build_feature_rows(Tables(spark, small_dir).history(), dictionaries)
    )
    assert (count("Exchange", plan), count("Sort", plan), count("Window", plan)) == (
        2,
        1,
        1,
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.calendar_lag_features,
        exploration.series_anomalies,
        exploration.series_partial_autocorrelation,
        exploration.series_stationarity,
    ],
)
def test_series_jobs_shuffle_once_to_deduplicate_and_once_by_series(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert count("Exchange", plan) == 2
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (evaluation.accuracy_by_grain, 1),
        (evaluation.top_error_series, 0),
    ],
)
def test_forecasts_are_read_once_or_from_checkpoint(
    spark, small_dir, plan_of, job, scans
):
    assert (
        plan_of(job(spark, small_dir)).count("ReadSchema: struct<forecast_id") == scans
    )


def test_top_errors_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"10, Partial", plan_of(evaluation.top_error_series(spark, small_dir))
    )


@pytest.mark.usefixtures("as_if_large")
def test_catalog_is_broadcast_only_within_row_limit(
    spark, small_dir, plan_of, monkeypatch
):
    def count_broadcast_joins():
        plan = plan_of(dashboard.factor_adjusted_demand(spark, small_dir))
        return count("BroadcastHashJoin", plan)

    assert count_broadcast_joins() == 2
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    assert count_broadcast_joins() == 0
