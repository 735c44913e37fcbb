"""Validate and deduplicate change records, and upsert them into a stored panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, max_by, struct, when

from demandloom.functions.arithmetic import null_as_false
from demandloom.schemas import PANEL_KEY, PANEL_VALUES


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the record with the highest ``version_col`` for each key, preserving null values."""
    return df.groupBy(*key_cols).agg(*latest_value_aggregates(version_col, value_cols))


def latest_value_aggregates(
    version_col: str, value_cols: Sequence[str]
) -> list[Column]:
    """Build aggregates for each value at the highest ``version_col``, followed by that version."""
    latest_values = [max_by(name, version_col).alias(name) for name in value_cols]
    return [*latest_values, F.max(version_col).alias(version_col)]


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Return rows with a non-null brand and region and a date on the first day of a month."""
    return df.filter(_invalid_key_reason().isNull())


def filter_invalid_keys(df: DataFrame) -> DataFrame:
    """Return rows that fail key validation, with a ``reason`` column."""
    return df.withColumn("reason", _invalid_key_reason()).filter(
        col("reason").isNotNull()
    )


def upsert_updates(history_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert one update per key into a history that tracks ``update_id`` and ``outcome``.

    An update overwrites all value columns unless the stored ``update_id`` is the same or newer,
    so the upsert is idempotent and safe for out-of-order updates. Other columns pass through.
    """
    target_df = history_df.withColumn("is_stored", lit(True))
    source_df = updates_df.select(
        *PANEL_KEY, struct(*PANEL_VALUES, "update_id").alias("new")
    )
    is_newer = col("new").isNotNull() & ~null_as_false(
        col("update_id") >= col("new.update_id")
    )
    outcome = (
        when(col("is_stored").isNull(), "inserted")
        .when(is_newer & (col("outcome") == "kept"), "replaced")
        .otherwise(col("outcome"))
    )
    merged_cols = {
        name: when(is_newer, col("new")[name]).otherwise(col(name))
        for name in [*PANEL_VALUES, "update_id"]
    }
    merged_df = target_df.join(source_df, PANEL_KEY, "full").withColumns(
        {**merged_cols, "outcome": outcome}
    )
    return merged_df.select(*history_df.columns)


def _invalid_key_reason() -> Column:
    return (
        when(col("date").isNull(), "no_date")
        .when(col("brand").isNull(), "no_brand")
        .when(col("region").isNull(), "no_region")
        .when(dayofmonth("date") != 1, "not_month_start")
    )
