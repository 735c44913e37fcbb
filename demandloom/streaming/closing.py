"""Event-time month close, with revisions and corrections so that late data is never dropped.

The stream has two branches. A windowed aggregation in append mode emits each run of a month once,
when the ``received_at`` watermark passes it, and then evicts its state. A stateless branch appends
every update to a ledger, however late it arrives. Verdicts are computed from the ledger, only for
the months affected by a closing run or a late update.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    hour,
    lit,
    make_timestamp,
    minute,
    month,
    second,
    timestamp_seconds,
    unix_date,
    when,
    window,
    year,
)

from demandloom.functions.arithmetic import null_as_false
from demandloom.operators import accuracy, month_close, updates
from demandloom.operators.month_close import RUN_HOUR, RUN_KEY, VERDICT_COLUMNS
from demandloom.operators.panel import in_months
from demandloom.schemas import PANEL_KEY
from demandloom.session import checkpoint
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace
from demandloom.streaming.runner import DEFAULT_OPTIONS, StreamOptions, run_stream

# Values of the log's ``cause`` column, recording why an entry was written.
RUN_CLOSED = "run_closed"
INPUT_ENDED = "input_ended"
LATE_ROWS = "late_rows"

# Windows are aligned to the Unix epoch (Thursday 00:00), four days before a Monday.
_WEEKLY_WINDOW = {"windowDuration": "7 days", "startTime": f"{4 * 24 + RUN_HOUR} hours"}
_LEDGER_SCHEMA = "date date, brand string, region string, sales bigint, update_id bigint, run_date date"
_ASSESSMENT_SCHEMA = (
    "revision int, updates bigint, pairs bigint, mape double, mape_action string"
)
_LOG_SCHEMA = (
    f"date date, run_date date, {_ASSESSMENT_SCHEMA}, edition int, cause string, "
    f"previous struct<{_ASSESSMENT_SCHEMA}>"
)


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
    patience: str = "0 seconds",
    more_to_come: bool = False,
) -> DataFrame:
    """Close each sales month with a verdict on the champion model, revising it as actuals arrive.

    A month closes as revision 0 at 08:00 on the first Monday on or after the 8th of the next month.
    Each later Monday with updates for it adds a revision. A run is published once, when arrival
    times pass it by ``patience`` (the watermark delay) or when the input ends. With
    ``more_to_come``, or if a running stream is stopped, open runs wait for the next start.

    An update that arrives after its run was published corrects that run and all later ones.
    ``month_close_log`` records every edition with its ``cause`` and the verdict it replaced.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    store = _MonthCloseStore(workspace, tables)
    valid_updates = updates.filter_valid_keys(options.read(tables, "demand_updates"))
    scheduled_updates = valid_updates.withColumn("run_date", month_close.due_run_date())
    stream = _add_month_close_events(scheduled_updates, patience)
    run_stream(
        stream, workspace, "month_close", store.take, [], options, output_mode="append"
    )
    if not (more_to_come or options.every):
        store.publish_the_rest()
    return store.published().drop("edition")


def month_close_log_table(workspace: Workspace) -> StoredTable:
    """Return the log of all verdicts and corrections published by ``stream_month_close``."""
    return workspace.table("month_close_log", schema=_LOG_SCHEMA)


def _add_month_close_events(scheduled_updates: DataFrame, patience: str) -> DataFrame:
    """Union the updates with one close event (null ``update_id``) per month and run as it closes.

    Spark uses the minimum of the two branches' watermarks. An update is never due before it
    arrives, so the arrival watermark is the one that applies.
    """
    arrivals = scheduled_updates.withColumn(
        "arrived_at", _to_utc_timestamp("received_at")
    )
    cutoff_seconds = (
        unix_date("run_date").cast("bigint") * 86_400 + RUN_HOUR * 3_600 - 1
    )
    close_events = (
        scheduled_updates.withColumn("due_at", timestamp_seconds(cutoff_seconds))
        .withWatermark("due_at", "0 seconds")
        .groupBy(window("due_at", **_WEEKLY_WINDOW), *RUN_KEY)
        .count()
    )
    update_events = arrivals.withWatermark("arrived_at", patience).select(
        *PANEL_KEY, "sales", "update_id", "run_date"
    )
    return update_events.unionByName(
        close_events.select(*RUN_KEY), allowMissingColumns=True
    )


def _to_utc_timestamp(moment: str) -> Column:
    """Interpret a timezone-naive timestamp column as UTC, truncated to whole seconds."""
    extractors = (year, month, dayofmonth, hour, minute, second)
    return make_timestamp(*(extract(moment) for extract in extractors), lit("UTC"))


class _MonthCloseStore:
    """Storage for the update ledger and the verdict log.

    Only new or changed verdicts are appended to the log, so each step is idempotent.
    """

    def __init__(self, workspace: Workspace, tables: Tables):
        self._tables = tables
        self._log = month_close_log_table(workspace)
        self._ledger = workspace.table("month_close_ledger", "date", _LEDGER_SCHEMA)

    def published(self) -> DataFrame:
        return updates.get_latest_records(
            self._log.read(), RUN_KEY, "edition", VERDICT_COLUMNS
        )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        is_closing = col("update_id").isNull()
        run_date = col("run_date")
        self._ledger.append(batch.filter(~is_closing), batch_id)
        runs = checkpoint(
            batch.groupBy(*RUN_KEY).agg(F.max(is_closing).alias("is_closing"))
        )
        already_closed = self._log.read().filter(col("cause") == RUN_CLOSED)
        closed = (
            runs.filter("is_closing")
            .select(run_date)
            .union(already_closed.select(run_date))
        )
        is_closed = null_as_false(run_date <= closed.select(F.max(run_date)).scalar())
        is_late = null_as_false(
            run_date < already_closed.select(F.max(run_date)).scalar()
        )

        affected_runs = self._with_overtaken(runs).filter(
            is_closed | col("is_overtaken")
        )
        self._publish(
            affected_runs, when(is_late, LATE_ROWS).when(is_closed, RUN_CLOSED)
        )

    def publish_the_rest(self) -> None:
        runs = self._ledger.read().select(*RUN_KEY).distinct()
        self._publish(
            runs.join(self._log.read(), RUN_KEY, "left_anti"), lit(INPUT_ENDED)
        )

    def _publish(self, affected_runs: DataFrame, default_cause: Column) -> None:
        """Recompute verdicts for the affected months and log the changes.

        A new run is logged only if it has a cause or a later run of its month is published.
        """
        months = self._ledger.partitions_of(affected_runs)
        if not months:
            return
        forecast_log = self._tables.raw("forecast_log").filter(in_months(months))
        forecasts = accuracy.get_latest_forecasts(forecast_log, accuracy.CHAMPION)
        verdicts = month_close.compute_verdicts(self._ledger.read(months), forecasts)
        changed = self._with_overtaken(
            month_close.diff_against_published(verdicts, self.published())
        )
        cause = when(col("is_overtaken"), LATE_ROWS).otherwise(default_cause)
        entries = changed.withColumn("cause", cause).dropna(subset="cause")
        self._log.append(entries.select(*self._log.read().columns))

    def _with_overtaken(self, runs: DataFrame) -> DataFrame:
        """Flag runs dated on or before the latest published run of their month."""
        latest = self._log.read().groupBy("date").agg(F.max("run_date").alias("latest"))
        is_overtaken = null_as_false(col("run_date") <= col("latest"))
        return runs.join(latest, "date", "left").withColumn(
            "is_overtaken", is_overtaken
        )
