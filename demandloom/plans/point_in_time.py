"""Point-in-time features for audits and for backtests without look-ahead bias.

Both jobs read the workspace's ``sales_versions`` table, which is bucketed by series and holds
every version of each sales record with the time it became available.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandloom.operators import as_known, lookups
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint
from demandloom.sources.by_series import SeriesTable, build_series_id
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace


def point_in_time_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the lag features for each forecast lookup's series as of the request time.

    Lookups that cannot be parsed are dropped. Later updates never change a result.
    """
    tables = Tables(spark, data_dir)
    versions = load_versioned_history(Workspace(spark, output_dir), tables)
    parsed = lookups.parse_lookups(tables.records("forecast_lookups"), "asked_at")
    valid_lookups = parsed.dropna(subset=PANEL_KEY).withColumn(
        "series", build_series_id()
    )
    return as_known.lookup_features_as_of(valid_lookups, versions.read())


def lag_features_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    moment: str | None = None,
) -> DataFrame:
    """Return the full panel with calendar lags as of ``moment`` (UTC, defaults to now)."""
    versions = load_versioned_history(
        Workspace(spark, output_dir), Tables(spark, data_dir)
    )
    return as_known.panel_features_as_of(
        versions.read(), lit(moment).cast("timestamp_ntz")
    )


def load_versioned_history(workspace: Workspace, tables: Tables) -> SeriesTable:
    """Sync the workspace's versioned history with the source tables and return it.

    New updates are appended. If the base history has changed, the table is rewritten with its
    stored updates preserved, so the source does not need to redeliver them.
    """
    table = workspace.series_table("sales_versions")
    state = tables.history_state()
    metadata = table.notes()
    incoming = as_known.updates_to_versions(tables.raw("demand_updates"))
    stored = (
        table.read().dropna(subset="update_id").drop("series")
        if metadata
        else incoming.limit(0)
    )
    new_updates = incoming.join(stored, "update_id", "left_anti")
    if metadata != {"history": state}:
        base_versions = as_known.history_to_versions(tables.history("sales"))
        estimated_rows = state["rows"] + tables.raw("demand_updates").count()
        table.replace(
            base_versions.unionByName(stored).unionByName(new_updates),
            estimated_rows,
            history=state,
        )
    elif not (checkpointed_updates := checkpoint(new_updates)).isEmpty():
        table.append(checkpointed_updates)
    return table
