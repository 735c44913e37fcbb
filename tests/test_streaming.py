"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from demandloom.sources.documents import DocumentLog
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace
from demandloom.streaming import demand
from demandloom.streaming.runner import StreamOptions, deduplicate_stream
from tests import awkward
from tests.building import NOON, month, panel_row, values, write_tables
from tests.comparing import assert_same_rows

ONE_FILE_PER_BATCH_OPTIONS = StreamOptions(max_batch_bytes=1)


def run_with_injected_failure(
    spark, job, table_name, input_dir, output_dir, monkeypatch
):
    """Stream ``table_name`` in three micro-batches, restarting after an injected failure.

    The second micro-batch fails right after its first table is written.
    """
    tables = awkward.tables()
    rows = tables[table_name]
    data_dir = write_tables(input_dir, **{**tables, table_name: rows[0::3]})
    job(spark, data_dir, output_dir=output_dir, options=ONE_FILE_PER_BATCH_OPTIONS)
    for batch_rows in (rows[1::3], rows[2::3]):
        write_tables(input_dir, **{table_name: batch_rows})

    original_publish = DocumentLog.publish

    def publish_then_fail(log, document, after=None):
        original_publish(log, document, after)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(DocumentLog, "publish", publish_then_fail)
        job(spark, data_dir, output_dir=output_dir, options=ONE_FILE_PER_BATCH_OPTIONS)
    return job(
        spark, data_dir, output_dir=output_dir, options=ONE_FILE_PER_BATCH_OPTIONS
    )


def test_late_actuals_update_existing_follow_ups_without_duplicates(
    spark, tmp_path, output_dir
):
    forecast = (1, NOON, "champion", month(84), "A", "r", 88.0, None, None)
    data_dir = write_tables(tmp_path, forecast_log=[forecast])
    snapshots = []
    for update_id, sales in enumerate([100, 110, 88, 88]):
        update = (update_id, NOON, *panel_row(month(84), sales=sales))
        write_tables(tmp_path, demand_updates=[update])
        if update_id != 2:
            runs_df = demand.stream_weekly_monitor(
                spark, data_dir, output_dir=output_dir
            )
            follow_ups_df = (
                Workspace(spark, output_dir).table("weekly_follow_ups").read()
            )
            snapshots.append(values(follow_ups_df, "follow_up"))
    assert [run_date.day for (run_date,) in values(runs_df, "run_date")] == [
        10,
        17,
        24,
        31,
    ]
    assert snapshots == [[("warning",)] * 4, [("retraining_request",)] * 4, []]


def test_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    workspace = Workspace(spark, output_dir)
    data_dir = write_tables(
        tmp_path / "data", demand_updates=[(1, NOON, *panel_row(month(0)))]
    )
    staging_dir = write_tables(
        tmp_path / "later", demand_updates=[(2, NOON, *panel_row(month(0)))]
    )
    job_kwargs = {
        "output_dir": output_dir,
        "options": StreamOptions(every="200 milliseconds"),
    }

    def wait_for_update(update_id):
        deadline = time.monotonic() + 120
        while values(demand.live_panel(workspace), "update_id") != [(update_id,)]:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            demand.stream_panel_upsert, spark, data_dir, **job_kwargs
        )
        try:
            wait_for_update(1)
            # A hard link makes the file appear atomically, as the file stream source requires.
            table = "demand_updates.parquet"
            os.link(
                f"{staging_dir}/{table}/part-000.parquet",
                f"{data_dir}/{table}/part-001.parquet",
            )
            wait_for_update(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(stream_future.result(), "update_id", "versions") == [(2, 2)]


def test_stream_deduplication_uses_no_python_udfs(spark, awkward_dir, capsys):
    deduplicate_stream(
        ONE_FILE_PER_BATCH_OPTIONS.read(Tables(spark, awkward_dir), "endpoint_log"),
        "call_id",
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StreamingDeduplicate") == 2 and not re.search(
        "Arrow|Python|Pandas", plan
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (demand.stream_panel_upsert, "live_panel"),
        (demand.stream_brand_totals, "live_sales"),
    ],
)
def test_single_row_batch_appends_one_row_until_compaction(
    spark, tmp_path, output_dir, job, name
):
    workspace = Workspace(spark, output_dir)
    initial_updates = [
        (n, NOON, *panel_row(month(0), region=str(n))) for n in range(20)
    ]
    for updates in (
        initial_updates,
        [(20, NOON, *panel_row(month(0), region="0", sales=5))],
    ):
        data_dir = write_tables(tmp_path, demand_updates=updates, monthly_demand=[])
        before_compaction = job(spark, data_dir, output_dir=output_dir).toArrow()
    assert [
        spark.read.parquet(path).count() for path in workspace.table(name).folders()
    ] == [20, 1]
    demand.compact_live_tables(workspace)
    assert workspace.table(name).read().count() == 20
    assert_same_rows(job(spark, data_dir, output_dir=output_dir), before_compaction)
