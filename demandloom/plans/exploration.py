"""Exploratory time series analysis to run before modelling."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import (
    change_points,
    correlations,
    diagnostics,
    factors,
    features,
    shared_shifts,
)
from demandloom.plans.preparation import get_or_build_codes
from demandloom.schemas import MODEL_INPUTS
from demandloom.sources.models import read_dictionaries
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' sales into multiplicative trend, seasonal and residual components."""
    return diagnostics.decompose(Tables(spark, data_dir).history("sales"))


def series_anomalies(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Detect months in which a series deviates sharply from its trend and seasonality."""
    return diagnostics.detect_anomalies(
        Tables(spark, data_dir).history("sales"), deviations
    )


def series_change_points(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest: int = change_points.MIN_SEGMENT_LENGTH,
    penalty_factor: float = change_points.PENALTY_FACTOR,
) -> DataFrame:
    """Detect the date and size of level shifts in each series' deseasonalized demand.

    Recent months are included. Seasonality is estimated from the history only, so that the
    seasonal component cannot absorb a recent shift.
    """
    tables = Tables(spark, data_dir)
    panel_df = change_points.merge_panels(
        tables.raw("monthly_demand"), tables.raw("recent_demand")
    )
    deseasonalized_df = change_points.deseasonalize(panel_df, tables.history("sales"))
    return change_points.detect_level_segments(
        deseasonalized_df, shortest, penalty_factor
    )


def shared_level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    false_alarm_rate: float = shared_shifts.FALSE_ALARM_RATE,
) -> DataFrame:
    """Flag quarters in which more of a brand's or region's series shifted than expected by chance.

    Such shifts have a common cause, like a product launch or a dealer network closure, and call for
    a new model feature or retraining. Uniform market-wide shifts are not flagged.
    """
    return shared_shifts.shifts_by_group(
        series_change_points(spark, data_dir), false_alarm_rate
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 24
) -> DataFrame:
    """Compute each series' autocorrelation to help select moving-average and seasonal orders."""
    return diagnostics.autocorrelation(
        Tables(spark, data_dir).history("sales"), max_lag
    )


def series_partial_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 12
) -> DataFrame:
    """Compute each series' partial autocorrelation to help select autoregressive orders."""
    return diagnostics.partial_autocorrelation(
        Tables(spark, data_dir).history("sales"), max_lag
    )


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an augmented Dickey-Fuller test on each series, before and after differencing."""
    return diagnostics.stationarity(Tables(spark, data_dir).history("sales"))


def feature_correlations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among the model features and sales."""
    tables = Tables(spark, data_dir)
    dictionaries = read_dictionaries(
        get_or_build_codes(Workspace(spark, output_dir), tables)
    )
    features_df = features.build_feature_rows(tables.history(), dictionaries)
    return correlations.correlation_matrix(features_df, [*MODEL_INPUTS, "sales"])


def estimate_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion uplift and annual growth per brand, net of seasonality and region size."""
    return factors.estimate_factors(
        Tables(spark, data_dir).history("sales", "promotion")
    )
