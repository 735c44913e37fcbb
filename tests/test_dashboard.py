"""Test dashboard filters and KPI edge cases."""

import pytest
from demandloom.operators.panel import PanelFilter
from demandloom.plans import dashboard, evaluation
from tests.building import month, panel_row, values, write_tables


def test_selection_kpis_match_equivalent_saved_filter(spark, awkward_dir):
    selection = PanelFilter(["Twin", "Constant"], None, 2019, None)
    ad_hoc_kpis = dashboard.overview_kpis(
        spark, awkward_dir, selection=selection
    ).first()
    saved_kpis = (
        dashboard.saved_filter_kpis(spark, awkward_dir).filter("filter_id = 1").first()
    )
    assert (ad_hoc_kpis["top_brand"], ad_hoc_kpis["top_share_pct"]) == (
        "Constant",
        50.0,
    )
    assert (ad_hoc_kpis["peak_month"], saved_kpis["peak_month"]) == ("January", 1)
    assert ad_hoc_kpis["total_sales"] == saved_kpis["total_sales"] == 4 * 71 * 50


@pytest.mark.parametrize(
    "selection",
    [
        PanelFilter(brands=[]),
        PanelFilter(regions=["nowhere"]),
        PanelFilter(year_from=2022, year_to=2021),
    ],
)
def test_empty_selection_returns_no_rows(spark, awkward_dir, selection):
    assert (
        dashboard.overview_kpis(spark, awkward_dir, selection=selection).collect() == []
    )


def test_cards_format_kpis_as_text(spark, tmp_path):
    rows = [
        panel_row(month(0), sales=1000),
        panel_row(month(2), sales=1153, promotion=1),
    ] * 2
    cards_df = dashboard.overview_cards(
        spark, write_tables(tmp_path, monthly_demand=rows)
    )
    assert values(cards_df, "card_no", "text") == [
        (1, "2,153"),
        (2, "A"),
        (3, "March"),
        (4, "+15.3%"),
    ]


def test_formats_past_runs_as_comparison_tables(spark, awkward_dir):
    comparison_df = evaluation.run_comparison_tables(spark, awkward_dir)
    first_run, second_run = values(
        comparison_df, "run_id", "best_model", "best_mape", "comparison"
    )
    assert (first_run[:3], second_run[:3]) == ((0, "trees_a", 9.99), (1, None, None))
    assert first_run[3].splitlines() == [
        "market_arima   MAE       190   RMSE       240   MAPE   15.0%",
        "trees_a        MAE         -   RMSE         -   MAPE   10.0%   (best)",
        "trees_a        MAE         -   RMSE         -   MAPE   10.0%   (best)",
        "-              MAE         -   RMSE         -   MAPE   10.0%",
    ]
