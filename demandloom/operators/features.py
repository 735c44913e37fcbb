"""Lag, rolling and calendar features. To avoid leakage, none uses current or future sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    element_at,
    lead,
    lit,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from demandloom.functions import calendar
from demandloom.functions.arithmetic import null_as_false
from demandloom.operators.encoding import encode
from demandloom.schemas import FEATURE_TABLE_COLUMNS, PANEL_KEY, SERIES_KEY

# Lag offsets and window sizes for the rolling means and standard deviations, in months.
LAGS = (1, 3, 12)
MEAN_SPANS = (3, 6)
STD_SPANS = (3,)


def lag_columns(
    keys: Sequence[str] = SERIES_KEY,
    target: str = "sales",
    *,
    lags: Sequence[int] = LAGS,
    mean_spans: Sequence[int] = MEAN_SPANS,
    std_spans: Sequence[int] = STD_SPANS,
    by_calendar: bool = False,
) -> dict[str, Column]:
    """Return lags, rolling means and rolling sample standard deviations of ``target``, by name.

    Offsets count a series' rows, or calendar months if ``by_calendar``; the two differ only after
    a gap. All columns share one window, so they need one shuffle and one sort. The standard
    deviation of fewer than two values is 0.
    """
    if by_calendar:
        frame = calendar.monthly_window(keys).rangeBetween
        columns = {f"lag_{lag}": calendar.lag_months(target, lag, keys) for lag in lags}
    else:
        series_window = Window.partitionBy(*keys).orderBy("date")
        frame = series_window.rowsBetween
        columns = {f"lag_{lag}": F.lag(target, lag).over(series_window) for lag in lags}
    for span in mean_spans:
        columns[f"rolling_mean_{span}"] = avg(target).over(frame(-span, -1))
    for span in std_spans:
        stddev = stddev_samp(target).over(frame(-span, -1))
        columns[f"rolling_std_{span}"] = coalesce(stddev, lit(0.0))
    return columns


def next_lag_columns(sales_history: Column) -> dict[str, Column]:
    """Return the ``lag_columns`` features for the month after a gap-free array of sales."""

    def last_values(span: int) -> list[Column]:
        return [element_at(sales_history, -offset) for offset in range(span, 0, -1)]

    columns = {f"lag_{lag}": element_at(sales_history, -lag) for lag in LAGS}
    for span in MEAN_SPANS:
        columns[f"rolling_mean_{span}"] = sum(last_values(span)) / span
    for span in STD_SPANS:
        mean = sum(last_values(span)) / span
        sum_of_squares = sum((value - mean) ** 2 for value in last_values(span))
        columns[f"rolling_std_{span}"] = sqrt(sum_of_squares / (span - 1))
    return columns


def build_feature_rows(
    panel: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the panel columns and all model features for rows whose lags are all non-null."""
    return finalize_feature_rows(panel.withColumns(lag_columns()), dictionaries)


def build_new_feature_rows(
    history: DataFrame, incoming: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Build features for the ``incoming`` rows that are ``is_recent`` and not in ``history``.

    Lags can draw on all rows of both tables. Only key and sales are read from the history, and rows
    before the lag lookback are dropped before features are computed. A restated key sorts directly
    after its original, so it is detected without a join.
    """
    combined = history.select(*PANEL_KEY, "sales").unionByName(
        incoming, allowMissingColumns=True
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "date", asc_nulls_first("is_recent")
    )
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_recent_date = F.min(when(col("is_recent"), col("date"))).over(full_window)
    is_before_lookback = lead("date", max(LAGS)).over(series_window) < first_recent_date
    is_restated = col("date") == F.lag("date").over(series_window)
    # Drop restated rows first, or they would count towards the lag offsets.
    deduped = combined.withColumn("is_needed", ~null_as_false(is_restated)).filter(
        "is_needed"
    )
    pruned = deduped.withColumn("is_needed", ~null_as_false(is_before_lookback)).filter(
        "is_needed"
    )
    return finalize_feature_rows(
        pruned.withColumns(lag_columns()).filter("is_recent"), dictionaries
    )


def find_stale_rows(previous_panel: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the previous panel's feature rows that are missing or changed in ``rebuilt``."""
    lags = lag_columns(mean_spans=(), std_spans=())
    previous_df = previous_panel.withColumns(lags).dropna(subset=list(lags))
    # Wrap the values in a struct to make the comparison null-safe.
    values = struct("sales", *lags).alias("figures")
    old_df, new_df = (df.select(*PANEL_KEY, values) for df in (previous_df, rebuilt))
    return old_df.join(new_df, old_df.columns, "left_anti").select(
        *PANEL_KEY, "figures.*"
    )


def finalize_feature_rows(
    lagged_df: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Complete ``build_feature_rows`` for a panel that already has its ``lag_columns``."""
    complete_df = lagged_df.dropna(subset=[f"lag_{lag}" for lag in LAGS])
    features_df = complete_df.withColumns(calendar.calendar_features())
    return encode(features_df, dictionaries).select(*FEATURE_TABLE_COLUMNS)
