"""Test stored tables, documents and input files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from demandloom.literals import create_local_df
from demandloom.plans import dashboard
from demandloom.schemas import PANEL_COLUMNS
from demandloom.session import get_shared_dir, get_task_count
from demandloom.sources import files
from demandloom.sources.stored import CSV, JSON_LINES, PARQUET
from demandloom.sources.tables import Tables, read_panel
from demandloom.sources.workspace import Workspace
from tests.building import HEADER, month, panel_row, values, write_tables

SCHEMA = "id int, year int, text string"


@pytest.fixture
def workspace(spark, output_dir):
    return Workspace(spark, output_dir)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def content(table):
    return values(table.read(), "id", "year", "text")


def test_unwritten_table_reads_as_empty_only_with_schema(workspace):
    assert content(workspace.table("t", schema=SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        workspace.table("t").read()


@pytest.mark.parametrize("write", ["replace", "append", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(spark, workspace, frame, write):
    table = workspace.table("t", "year").replace(frame((1, 2020, "old")))
    text = when(col("id") < 90, "new").otherwise(raise_error(lit("lost executor")))
    columns = {"id": col("id").cast("int"), "year": lit(2020), "text": text}
    failing_df = spark.range(100).withColumns(columns)
    with pytest.raises(Exception, match="lost executor"):
        getattr(table, write)(failing_df)
    assert content(table) == [(1, 2020, "old")]
    table.append(frame((2, 2020, "later")))
    assert content(table) == [(1, 2020, "old"), (2, 2020, "later")]


def test_conflicting_write_fails_and_preserves_concurrent_commit(
    workspace, frame, monkeypatch
):
    table = workspace.table("t", "year")

    def inject_concurrent_write(spark, path):
        monkeypatch.undo()
        table.append(frame((2, 2020, "faster")))
        return files.subfolders(spark, path)

    monkeypatch.setattr(files, "subfolders", inject_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(frame((1, 2020, "slower")))
    assert content(table) == [(2, 2020, "faster")]


def test_upsert_rewrites_only_affected_partitions(workspace, frame):
    table = workspace.table("t", "year")
    table.replace(frame((1, 2020, "a"), (2, 2021, "b"), (3, 2021, "c")))
    unaffected_partition = table.folders()[0]
    snapshot_df = table.read()
    table.upsert(frame((2, 2021, None), (4, 2022, "d")), ["id"])
    assert content(table) == [
        (1, 2020, "a"),
        (2, 2021, None),
        (3, 2021, "c"),
        (4, 2022, "d"),
    ]
    assert unaffected_partition in table.folders() and unaffected_partition.endswith(
        "year=2020"
    )
    assert table.superseded_folders() == []
    assert values(snapshot_df, "text") == [("a",), ("b",), ("c",)]


def test_append_new_skips_existing_keys(workspace, frame):
    table = workspace.table("t", "year").append_new(frame((1, 2020, "first")), ["id"])
    table.append_new(frame((1, 2020, "second"), (2, 2021, "new")), ["id"])
    assert content(table) == [(1, 2020, "first"), (2, 2021, "new")]


def test_replayed_batch_is_skipped_after_compaction(workspace, frame):
    table = (
        workspace.table("t")
        .append(frame((1, 2020, "a")), 0)
        .append(frame((2, 2020, "b")), 1)
    )
    table.replace(table.read()).append(frame((2, 2020, "b")), 1)
    assert content(table) == [(1, 2020, "a"), (2, 2020, "b")]
    assert (len(table.folders()), len(table.superseded_folders())) == (1, 2)


def test_reopened_table_preserves_partitioning_and_format(workspace, frame):
    table = workspace.table("t", "year", file_format=CSV).replace(frame((1, 2020, "a")))
    reopened_table = workspace.table("t")
    reopened_table.replace(reopened_table.read())
    assert content(table.upsert(frame((1, 2020, "b")), ["id"])) == [(1, 2020, "b")]
    assert content(reopened_table) == [(1, 2020, "b")]


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES, PARQUET], ids=lambda fmt: fmt.name
)
def test_round_trip_preserves_text_and_nulls(workspace, frame, file_format):
    texts = [None, "", " ", " pad ", "a,b", '"', '""', "back\\", '\\"']
    texts += ["a\nb", "a\r\nb", "#x", "NULL", "Ž"]
    rows = [(row_id, None, text) for row_id, text in enumerate(texts)]
    assert (
        content(workspace.table("t", file_format=file_format).replace(frame(*rows)))
        == rows
    )


def test_publishing_document_increments_version_and_updates_latest(workspace):
    log = workspace.documents("notes")
    assert (log.count(), log.latest()) == (0, None)
    for version in range(1, 11):
        assert log.publish({"n": version, "on": date(2025, 1, version)}) == version
        assert log.count() == log.latest()["n"] == version
    assert log.read(3) == {"n": 3, "on": "2025-01-03"}


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "a.txt", "Ž first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "a.txt", "second")
    assert files.read_text(spark, str(tmp_path / "a.txt")) == "Ž first"


def test_csv_panel_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(
        'sales,remark,date,brand\n12.0,x,2024-01-01,"A, Inc."\nNaN,y,2024-02-01,B\n'
    )
    panel = read_panel(spark, str(path))
    assert panel.dtypes == [("date", "date"), ("brand", "string"), ("sales", "bigint")]
    assert values(panel, *panel.columns) == [
        (month(72), "A, Inc.", 12),
        (month(73), "B", None),
    ]


def test_jobs_run_on_csv_history(spark, tmp_path):
    (tmp_path / "monthly_demand.csv").write_text(
        f"{HEADER}\n" + "2024-01-01,A,r,7,1,0,0,low\n" * 2
    )
    assert Tables(spark, str(tmp_path)).history().columns == PANEL_COLUMNS
    assert dashboard.overview_kpis(spark, str(tmp_path)).first()["total_sales"] == 7


def test_table_is_read_from_first_directory_containing_it(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "a", recent_demand=[panel_row(month(0), sales=1)]
    )
    panel = [panel_row(month(0), sales=2)]
    second_dir = write_tables(tmp_path / "b", recent_demand=panel, monthly_demand=panel)
    tables = Tables(spark, f"{first_dir},{second_dir}")
    assert (tables.recent().first()["sales"], tables.history().first()["sales"]) == (
        1,
        2,
    )


def test_merge_fails_on_concurrent_write_after_read(workspace, frame):
    table = workspace.table("t", "year").replace(frame((1, 2020, "a")))

    def merge_with_concurrent_write(existing_df, updates_df):
        table.append(frame((2, 2020, "meanwhile")))
        return existing_df.union(updates_df)

    with pytest.raises(FileExistsError):
        table.merge(frame((3, 2020, "late")), merge_with_concurrent_write)
    assert content(table) == [(1, 2020, "a"), (2, 2020, "meanwhile")]


def test_expire_deletes_only_unreferenced_data_from_same_writer(workspace, frame):
    other_writer_dirs = workspace.table("t").replace(frame((0, 2020, "a"))).folders()
    table = workspace.table("t")
    same_writer_dirs = [
        table.replace(frame((row_id, 2020, "a"))).folders() for row_id in (1, 2, 3)
    ]
    table.expire(keep_versions=2)
    assert [
        Path(folder).exists() for (folder,) in (other_writer_dirs, *same_writer_dirs)
    ] == [True, False, True, True]


def test_default_workspaces_get_unique_paths_under_shared_dir(spark):
    first_dir = Workspace(spark).folder
    second_dir = Workspace(spark).folder
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


class FakeContext:
    folder = None
    master = "yarn"

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_shared_dir_uses_checkpoint_config_or_falls_back_to_warehouse():
    def make_session(**settings):
        conf = {"spark.sql.warehouse.dir": "/warehouse", **settings}
        return SimpleNamespace(sparkContext=FakeContext(), conf=conf)

    assert (
        get_shared_dir(make_session(**{"spark.checkpoint.dir": "/shared"})) == "/shared"
    )
    assert get_shared_dir(make_session()) == "/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="all executors share"):
        get_shared_dir(make_session(**{"spark.sql.warehouse.dir": "file:/warehouse"}))


@pytest.mark.parametrize(("rows", "tasks"), [(0, 1), (25, 3), (500, 8), (10_000, 100)])
def test_task_count_scales_with_cores_and_rows(rows, tasks):
    assert get_task_count(rows, cores=8, rows_per_task=(10, 100)) == tasks
