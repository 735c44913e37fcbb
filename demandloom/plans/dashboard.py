"""Sales dashboard metrics. Jobs that take ``selection`` apply it as a filter on the history."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import factors, kpis, panel, saved_filters, sketches
from demandloom.operators.panel import NO_FILTER, PanelFilter
from demandloom.sources.tables import Tables


def overview_kpis(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return total sales, top brand, peak month, promotion uplift and growth; empty if no sales."""
    return kpis.headline_figures(
        _load_filtered_history(spark, data_dir, selection, "promotion")
    )


def overview_cards(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return the four KPI cards at the top of the dashboard, formatted for display."""
    return kpis.headline_cards(overview_kpis(spark, data_dir, selection=selection))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the headline KPIs for every saved filter."""
    tables = Tables(spark, data_dir)
    history_df = tables.history("sales", "promotion")
    return saved_filters.compute_filter_metrics(tables.raw("saved_filters"), history_df)


def selector_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted brand and region filter options, with their year ranges."""
    return panel.get_filter_options(Tables(spark, data_dir).raw("monthly_demand"))


def market_series(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return total monthly demand with month-over-month and year-over-year differences."""
    return kpis.with_differences(
        kpis.market_totals(_load_filtered_history(spark, data_dir, selection))
    )


def brand_monthly_trend(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return each brand's monthly demand, market share and rank."""
    return kpis.brand_trend(_load_filtered_history(spark, data_dir, selection))


def brand_ranking(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Rank brands by total demand, with each brand's market share and top region."""
    return kpis.rank_brands(_load_filtered_history(spark, data_dir, selection))


def region_totals(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Rank regions by total demand, with the ratio of the top region's demand to each one's."""
    return kpis.rank_regions(_load_filtered_history(spark, data_dir, selection))


def seasonal_profile(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return mean demand by calendar month with peak and trough, for the market and each brand."""
    return kpis.seasonality(_load_filtered_history(spark, data_dir, selection))


def promotion_effect(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return mean demand with and without promotion, for the market and each brand."""
    return kpis.promotion_uplift(
        _load_filtered_history(spark, data_dir, selection, "promotion")
    )


def annual_brand_growth(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Return annual demand and year-over-year growth, for the market and each brand."""
    return kpis.annual_growth(_load_filtered_history(spark, data_dir, selection))


def series_growth(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Compute compound annual growth per series and flag flat or declining series for review."""
    return kpis.growth_by_series(_load_filtered_history(spark, data_dir, selection))


def approx_market_coverage(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Estimate distinct counts of regions and series with sales, by brand and year with subtotals."""
    return sketches.selling_coverage(_load_filtered_history(spark, data_dir, selection))


def factor_adjusted_demand(
    spark: SparkSession, data_dir: str, *, selection: PanelFilter = NO_FILTER
) -> DataFrame:
    """Remove trend, seasonal, promotion and holiday effects and compare demand with the baseline plan."""
    tables = Tables(spark, data_dir)
    history_df = _load_filtered_history(
        spark, data_dir, selection, "promotion", "is_holiday_month"
    )
    return factors.adjust_demand(
        history_df, tables.raw("brand_catalog"), tables.raw("region_catalog")
    )


def _load_filtered_history(
    spark: SparkSession, data_dir: str, selection: PanelFilter, *values: str
) -> DataFrame:
    return selection.apply(Tables(spark, data_dir).history("sales", *values))
