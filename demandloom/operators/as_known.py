"""Point-in-time sales and features, computed from a history that retains every version.

The history has ``series``, the panel key, ``sales``, ``update_id`` and ``known_at``. The last two
are null for original records, which count as always known and are superseded by any update. All
grouping, window and join keys start with ``series``, so a bucketed history is never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from demandloom.functions import calendar
from demandloom.functions.arithmetic import null_as_false
from demandloom.operators import features, updates
from demandloom.operators.joins import broadcast_if_small, salted_join
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint

# A series with more lookups than this is a hot key, and its lookups are salted across tasks.
MAX_LOOKUPS_PER_TASK = 50_000

_ORIGINAL_UPDATE_ID = -(2**63)


def history_to_versions(history: DataFrame) -> DataFrame:
    """Convert panel rows to original versions, with null ``update_id`` and ``known_at``."""
    version_col_types = {"update_id": "bigint", "known_at": "timestamp_ntz"}
    null_cols = [
        lit(None).cast(dtype).alias(name) for name, dtype in version_col_types.items()
    ]
    return history.select(*PANEL_KEY, "sales", *null_cols)


def updates_to_versions(raw_updates: DataFrame) -> DataFrame:
    """Convert updates with valid keys to deduplicated versions."""
    known_at = col("received_at").alias("known_at")
    valid_updates = updates.filter_valid_keys(raw_updates)
    return valid_updates.select(*PANEL_KEY, "sales", "update_id", known_at).distinct()


def panel_features_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the panel known at ``as_of``, with calendar lags. A null ``as_of`` means no cutoff."""
    grouped = versions.filter(_is_known_at(as_of)).groupBy("series", *PANEL_KEY)
    panel = grouped.agg(max_by("sales", _version_rank()).alias("sales"))
    lags = features.lag_columns(["series", *SERIES_KEY], by_calendar=True)
    return panel.withColumns(lags).drop("series")


def lookup_features_as_of(
    lookups: DataFrame, versions: DataFrame, crowd: int = MAX_LOOKUPS_PER_TASK
) -> DataFrame:
    """Compute calendar lag features for each lookup's month, using data known at ``asked_at``.

    ``lookups`` has ``lookup_id``, ``asked_at``, ``series`` and the panel key, and is deduplicated.
    Lookups are shuffled to match the history's buckets. Series with more than ``crowd`` lookups use
    a salted join instead, which replicates their versions. Lookups with no versions are retained.
    """
    lookups = checkpoint(lookups.distinct())
    lookup_counts = lookups.groupBy("series").count()
    hot_keys = checkpoint(lookup_counts.filter(col("count") > crowd).select("series"))
    history = _with_successor(versions).hint("merge")
    if hot_keys.isEmpty():
        return _aggregate_lookups(lookups.join(history, "series", "left"))
    hot_keys = broadcast_if_small(hot_keys)
    regular_lookups, hot_lookups = (
        lookups.join(hot_keys, "series", how) for how in ("left_anti", "left_semi")
    )
    hot_history = _with_successor(versions.join(hot_keys, "series", "left_semi"))
    hot_joined = salted_join(hot_lookups, hot_history, ["series"], "lookup_id", "left")
    return _aggregate_lookups(regular_lookups.join(history, "series", "left")).union(
        _aggregate_lookups(hot_joined)
    )


def _with_successor(versions: DataFrame) -> DataFrame:
    """Add ``successor``: the earliest ``known_at`` among a ``month``'s higher-ranked versions.

    At any point in time, at most one version of a month is known while its successor is not.
    """
    rank_window = Window.partitionBy("series", "date").orderBy(_version_rank().desc())
    higher_ranked = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    # Wrap in a struct so that a null known_at (always known) sorts first instead of being ignored.
    successor = F.min(struct("known_at")).over(higher_ranked).alias("successor")
    return versions.select(
        "series", col("date").alias("month"), "sales", "known_at", successor
    )


def _aggregate_lookups(joined: DataFrame) -> DataFrame:
    """Aggregate lag features with one buffer per lookup, regardless of the number of months."""
    asked_at = col("asked_at")
    successor = col("successor")
    is_superseded = successor.isNotNull() & ~null_as_false(
        successor["known_at"] > asked_at
    )
    is_eligible = _is_known_at(asked_at) & ~is_superseded & (col("month") < col("date"))
    masked = joined.withColumn("sales", when(is_eligible, col("sales")))
    aggregates = [agg_expr.alias(name) for name, agg_expr in _lag_aggregates().items()]
    return (
        masked.groupBy("series", "lookup_id", *SERIES_KEY, "date")
        .agg(*aggregates)
        .drop("series")
    )


def _lag_aggregates() -> Mapping[str, Column]:
    """Return aggregate expressions over the months preceding a lookup's date."""
    sales = col("sales")
    months_ago = calendar.month_index() - calendar.month_index("month")
    aggregates = {
        "observations": count(sales),
        "last_known_date": F.max(when(sales.isNotNull(), col("month"))),
    }
    for lag in features.LAGS:
        aggregates[f"lag_{lag}"] = F.max(when(months_ago == lag, sales))
    for span in features.MEAN_SPANS:
        aggregates[f"rolling_mean_{span}"] = avg(when(months_ago <= span, sales))
    for span in features.STD_SPANS:
        aggregates[f"rolling_std_{span}"] = zeroifnull(
            stddev_samp(when(months_ago <= span, sales))
        )
    return aggregates


def _is_known_at(as_of: Column) -> Column:
    return ~null_as_false(col("known_at") > as_of)


def _version_rank() -> Column:
    return coalesce("update_id", lit(_ORIGINAL_UPDATE_ID))
