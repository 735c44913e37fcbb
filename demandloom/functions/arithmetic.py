"""Ratios and growth rates that return null where undefined, never an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 for an all-null group."""
    return coalesce(F.sum(value), lit(0))


def null_as_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def share_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return 100 * try_divide(numerator, denominator)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return 100 * (try_divide(current, previous) - 1)


def cagr_pct(end_value: Column, start_value: Column, years: Column) -> Column:
    """Return the compound annual growth rate in percent, or null if the values differ in sign."""
    ratio = try_divide(end_value, start_value)
    return when(ratio >= 0, 100 * (F.pow(ratio, 1 / greatest(years, lit(1))) - 1))


def argmax_name(name: Column, score: Column) -> Column:
    """Aggregate: return the top-scoring name, ignoring nulls and breaking ties by lowest name."""
    return min_by(
        name, when(name.isNotNull() & score.isNotNull(), struct(-score, name))
    )
