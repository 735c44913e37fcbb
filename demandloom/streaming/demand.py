"""Streaming jobs over the source database's change data capture (CDC) records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, try_divide, when, window

from demandloom.functions import errors, policy
from demandloom.functions.arithmetic import total
from demandloom.operators import accuracy, pairing, updates
from demandloom.operators.joins import salted_join
from demandloom.operators.panel import filter_known_sales
from demandloom.schemas import PANEL_KEY, PANEL_SCHEMA, PANEL_VALUES
from demandloom.session import checkpoint
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables, deduplicate_panel
from demandloom.sources.workspace import Workspace
from demandloom.streaming.batch_keys import BatchKeys, sort_by_series
from demandloom.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    deduplicate_stream,
    run_stream,
)

# Follow-up action triggered by each weekly health status.
FOLLOW_UP_ACTIONS = {"WATCH": "warning", "RETRAIN": "retraining_request"}

# Windows are aligned to the Unix epoch (Thursday 00:00). This offset makes them start on a
# Saturday at 08:00, so that they end 30 days later on a Monday at 08:00.
_RUN_WINDOW = {
    "windowDuration": "30 days",
    "slideDuration": "7 days",
    "startTime": "56 hours",
}
_RUNS_SCHEMA = "run_date date, pairs bigint, ape_sum double, ape_count bigint, mape double, mape_action string"


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain the latest record and a version count for each series and month.

    Each batch appends only its own latest records, regardless of table size; ``live_panel``
    merges them on read. Updates with invalid keys go to a rejects table.
    """
    workspace = Workspace(spark, output_dir)
    changes = _panel_changes_table(workspace)
    rejects = workspace.table("live_panel_rejects")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects.append(updates.filter_invalid_keys(batch_df), batch_id)
        versions = updates.filter_valid_keys(batch_df).withColumn("versions", lit(1))
        changes.append(_get_latest_panel_records(versions), batch_id)

    stream = deduplicate_stream(
        options.read(Tables(spark, data_dir), "demand_updates"), "update_id"
    )
    run_stream(
        stream, workspace, "panel_upsert", write_batch, [changes, rejects], options
    )
    return live_panel(workspace)


def live_panel(workspace: Workspace) -> DataFrame:
    """Read the output of ``stream_panel_upsert``, merged to one row per series and month."""
    return _get_latest_panel_records(_panel_changes_table(workspace).read())


def compact_live_tables(workspace: Workspace) -> None:
    """Compact the live panel, sales corrections and forecast pairs into one write each.

    Compaction keeps reads fast without changing results. Run it while the streams are stopped.
    """
    compactions = (
        (_panel_changes_table(workspace), _get_latest_panel_records),
        (_corrections_table(workspace), _get_latest_sales),
        (_pair_changes_table(workspace), pairing.pair_up),
    )
    for table, compact in compactions:
        if (snapshot := table.at()).exists():
            snapshot.replace(sort_by_series(compact(snapshot.read())))


def stream_brand_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain monthly brand totals, seeded from the history; corrections replace prior values.

    Each batch retracts the previous values of its keys and adds the latest ones, so totals are
    never fully recomputed. Selecting the latest version is idempotent, so this stream needs no
    state store. The history must not change after the workspace is initialized.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    corrections = _corrections_table(workspace)
    totals = workspace.table("live_brand_totals")
    if not totals.exists():
        initial_sales = _apply_corrections(tables.history("sales"), corrections.read())
        totals.replace(_aggregate_brand_totals(_compute_signed_deltas(initial_sales)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys = BatchKeys(batch_df)
        history = tables.raw("monthly_demand").select(*PANEL_KEY, "sales")
        matched_history = keys.source_rows(
            history, workspace.series_table("history_by_series")
        )
        original = deduplicate_panel(matched_history, "sales")
        previous = checkpoint(_get_latest_sales(keys.stored_rows(corrections)))
        latest = checkpoint(_get_latest_sales(previous.unionByName(batch_df)))

        retractions = _compute_signed_deltas(
            _apply_corrections(original, previous), sign=-1
        )
        combined = (
            totals.read()
            .unionByName(retractions)
            .unionByName(_compute_signed_deltas(latest))
        )
        # Commit the totals first: a replayed batch must still find the previous values to retract.
        totals.replace(_aggregate_brand_totals(combined), batch_id)
        corrections.append(sort_by_series(latest), batch_id)

    valid_updates = updates.filter_valid_keys(options.read(tables, "demand_updates"))
    stream = valid_updates.select(*PANEL_KEY, "sales", "update_id")
    run_stream(
        stream, workspace, "brand_totals", write_batch, [totals, corrections], options
    )
    return totals.read()


def stream_weekly_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Evaluate the champion model every Monday at 08:00 on actuals received in the prior 30 days.

    Each batch is joined only to the forecasts for its keys, and its errors are added to the runs
    whose windows contain them, even if they arrive late. ``weekly_summaries`` has one row per run,
    and ``weekly_follow_ups`` has one warning or retraining request per run that requires one.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    summaries = workspace.table("weekly_summaries", schema=_RUNS_SCHEMA)
    follow_ups = workspace.table("weekly_follow_ups")

    def write_batch(actuals: DataFrame, batch_id: int) -> None:
        log = tables.raw("forecast_log").filter(col("model") == accuracy.CHAMPION)
        forecasts = BatchKeys(actuals).source_rows(
            log, workspace.series_table("forecasts_by_series")
        )
        latest = accuracy.get_latest_forecasts(forecasts, accuracy.CHAMPION).dropna(
            subset="predicted"
        )
        pairs = salted_join(actuals, latest, PANEL_KEY, "update_id")
        runs = summaries.replace(
            _update_run_metrics(summaries.read(), pairs), batch_id
        ).read()
        follow_ups.replace(_get_follow_up_actions(runs), batch_id)

    valid_updates = filter_known_sales(
        updates.filter_valid_keys(options.read(tables, "demand_updates"))
    )
    sales_updates = valid_updates.select(
        "update_id", "received_at", *PANEL_KEY, "sales"
    )
    stream = deduplicate_stream(sales_updates, "update_id")
    run_stream(
        stream,
        workspace,
        "weekly_monitor",
        write_batch,
        [summaries, follow_ups],
        options,
    )
    return summaries.read().select("run_date", "pairs", "mape", "mape_action")


def stream_pair_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Join streaming forecasts with streaming actuals, including rows that are still unmatched.

    Spark's stream-stream outer join drops late rows, emits an unmatched row only after its state
    expires, and cannot update either side of a pair. Instead, the streams are unioned and each
    batch is joined with the stored pairs for its keys. Those keys' current rows are appended to
    ``forecast_pairs``, which also serves as a change feed; ``read_live_pairs`` merges it on read.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    changes = _pair_changes_table(workspace)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if changes.exists():
            batch_df = batch_df.union(
                BatchKeys(batch_df)
                .stored_rows(changes)
                .select(*pairing.PAIRING_INPUT_COLUMNS)
            )
        changes.append(sort_by_series(pairing.pair_up(batch_df)), batch_id)

    forecasts, actuals = (
        options.read(tables, name) for name in ("forecast_log", "demand_updates")
    )
    stream = pairing.union_forecasts_and_updates(forecasts, actuals)
    run_stream(stream, workspace, "pair_forecasts", write_batch, [changes], options)
    return read_live_pairs(workspace)


def read_live_pairs(workspace: Workspace) -> DataFrame:
    """Read the output of ``stream_pair_forecasts``, one row per forecast or unmatched actual."""
    return pairing.pair_up(_pair_changes_table(workspace).read())


def _pair_changes_table(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "forecast_pairs", partition_by="date", schema=pairing.PAIRS_SCHEMA
    )


def _panel_changes_table(workspace: Workspace) -> StoredTable:
    schema = f"{PANEL_SCHEMA}, update_id bigint, versions bigint"
    return workspace.table("live_panel", partition_by="date", schema=schema)


def _corrections_table(workspace: Workspace) -> StoredTable:
    schema = "date date, brand string, region string, sales bigint, update_id bigint"
    return workspace.table("live_sales", partition_by="date", schema=schema)


def _get_latest_panel_records(versions: DataFrame) -> DataFrame:
    latest_aggs = updates.latest_value_aggregates("update_id", PANEL_VALUES)
    return versions.groupBy(*PANEL_KEY).agg(
        *latest_aggs, F.sum("versions").alias("versions")
    )


def _get_latest_sales(versions: DataFrame) -> DataFrame:
    return updates.get_latest_records(versions, PANEL_KEY, "update_id", ["sales"])


def _update_run_metrics(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    window_metrics = pairs.groupBy(window("received_at", **_RUN_WINDOW)).agg(
        count("*").alias("pairs"),
        F.sum(errors.ape()).alias("ape_sum"),
        count(errors.ape()).alias("ape_count"),
    )
    metric_cols = ["pairs", "ape_sum", "ape_count"]
    return (
        runs.select("run_date", *metric_cols)
        .unionByName(
            window_metrics.select(to_date("window.end").alias("run_date"), *metric_cols)
        )
        .groupBy("run_date")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumn("mape", try_divide("ape_sum", "ape_count"))
        .withColumn("mape_action", policy.health_status(col("mape")))
    )


def _get_follow_up_actions(runs: DataFrame) -> DataFrame:
    flagged_runs = runs.filter(col("mape_action").isin(*FOLLOW_UP_ACTIONS))
    verdicts = flagged_runs.select(
        "run_date", "mape", col("mape_action").alias("follow_up")
    )
    return verdicts.replace(FOLLOW_UP_ACTIONS, subset=["follow_up"])


def _apply_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    uncorrected = history.join(corrections, PANEL_KEY, "left_anti")
    return uncorrected.unionByName(corrections, allowMissingColumns=True)


def _compute_signed_deltas(sales_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return each key's contribution to its brand totals, or its retraction if ``sign`` is -1."""
    return sales_df.select(
        "date",
        "brand",
        (sign * col("sales")).alias("sales"),
        lit(sign).alias("regions"),
        when(col("update_id").isNotNull(), sign).alias("updated_regions"),
    )


def _aggregate_brand_totals(contributions: DataFrame) -> DataFrame:
    sums = [total(name).alias(name) for name in ("sales", "regions", "updated_regions")]
    return contributions.groupBy("date", "brand").agg(*sums)
