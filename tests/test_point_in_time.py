"""Test the series-bucketed history, its query plans and point-in-time feature correctness."""

import re
import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from demandloom.operators import as_known, lookups
from demandloom.plans import point_in_time, point_in_time_sql
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.sources.by_series import build_series_id
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace
from demandloom.streaming.batch_keys import BatchKeys
from tests.building import (
    NOON,
    month,
    make_panel_df,
    panel_row,
    series_rows,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def versions(spark, small_dir):
    return point_in_time.load_versioned_history(
        Workspace(spark), Tables(spark, small_dir)
    )


@pytest.fixture(scope="module")
def questions(spark, small_dir):
    raw_df = Tables(spark, small_dir).records("forecast_lookups")
    parsed_df = lookups.parse_lookups(raw_df, "asked_at")
    valid_df = parsed_df.dropna(subset=PANEL_KEY).withColumn(
        "series", build_series_id()
    )
    return Workspace(spark).table("questions").replace(valid_df).read()


def test_feature_window_avoids_shuffle(versions, plan_of):
    plan = plan_of(
        as_known.panel_features_as_of(versions.read(), lit(NOON).cast("timestamp_ntz"))
    )
    assert "Bucketed: true" in plan and "Window" in plan and "Exchange" not in plan


def test_only_lookups_are_shuffled(versions, questions, plan_of):
    plan = plan_of(as_known.lookup_features_as_of(questions, versions.read()))
    (exchange,) = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert "lookup_id" in exchange and "sales" not in exchange


def test_single_series_read_scans_one_bucket(versions, plan_of):
    series_key = versions.read().select(*SERIES_KEY).first()
    series_df = versions.read_series([series_key])
    assert "SelectedBucketsCount: 1 out of 8" in plan_of(
        series_df.groupBy("series").count()
    )
    expected_df = versions.read().filter(
        (col("brand") == series_key[0]) & (col("region") == series_key[1])
    )
    assert_same_rows(series_df, expected_df.toArrow())


def test_pruned_buckets_are_never_opened(spark, tmp_path):
    series_keys = [("ab", "c"), ("a", "bc"), *zip("defgh", "🙂é語xy")]
    panel = make_panel_df(spark, [panel_row(month(0), *key) for key in series_keys])
    table = (
        Workspace(spark, str(tmp_path))
        .series_table("panel")
        .replace(panel, len(series_keys))
    )
    assert values(table.read_series([("a", "bc")]), *SERIES_KEY) == [("a", "bc")]
    (bucket_file,) = table.read_series([("d", "🙂")]).select(input_file_name()).first()
    for path in tmp_path.rglob("part-*.parquet"):
        if not bucket_file.endswith(path.name):
            path.write_bytes(b"deliberately unreadable")
    assert values(table.read_series([("d", "🙂")]), *SERIES_KEY) == [("d", "🙂")]


def test_salting_skewed_series_preserves_results(
    versions, questions, small_dir, plan_of
):
    features_df = as_known.lookup_features_as_of(questions, versions.read(), crowd=1)
    assert "_salt" in plan_of(features_df)
    assert_same_rows(
        features_df, run_sql(point_in_time_sql.POINT_IN_TIME_FEATURES, small_dir)
    )


def test_lookup_uses_latest_version_as_of_lookup_time(spark, tmp_path, output_dir):
    def make_update(update_id, received_at, sales):
        return (update_id, received_at, *panel_row(month(2), sales=sales))

    lookup_times = [NOON - TICK, NOON, NOON + DAY, NOON + 2 * DAY]
    lookup_rows = [
        (i, ts, "brand=A region=r month=2018-04") for i, ts in enumerate(lookup_times)
    ]
    lookup_rows += [(4, NOON, "brand=B region=r month=2018-04"), (5, NOON, "brand=A")]
    batches = [make_update(7, NOON, 31), make_update(6, NOON + DAY, 32)], [
        make_update(8, NOON + 2 * DAY, None)
    ]
    for batch_index, (first_sales, updates) in enumerate(
        [*zip((10, 10), batches), (11, [])]
    ):
        history = series_rows([first_sales, 20, 30, 40])
        data_dir = write_tables(
            tmp_path / str(batch_index),
            monthly_demand=history,
            demand_updates=updates * 2,
            forecast_lookups=lookup_rows,
        )
        features_df = point_in_time.point_in_time_features(
            spark, data_dir, output_dir=output_dir
        )
    assert values(
        features_df, "lookup_id", "observations", "last_known_date", "lag_1", "lag_3"
    ) == [
        (0, 3, month(2), 30, 11),
        (1, 3, month(2), 31, 11),
        (2, 3, month(2), 31, 11),
        (3, 2, month(1), None, 11),
        (4, 0, None, None, None),
    ]

    # The copied table is not registered in the catalog, which simulates a new session.
    copied_dir = shutil.copytree(output_dir, f"{tmp_path}/it's a copy")
    as_of_df = point_in_time.lag_features_as_known(
        spark, data_dir, output_dir=copied_dir, moment=str(NOON)
    )
    assert [row[1:] for row in values(as_of_df, "date", "sales", "lag_1")][2:] == [
        (31, 20),
        (40, 31),
    ]
    assert (
        Workspace(spark, copied_dir).series_table("sales_versions").read().count() == 7
    )


def test_small_batch_reads_by_bucket_and_large_batch_by_month(
    spark, small_dir, plan_of
):
    history = Tables(spark, small_dir).raw("monthly_demand")
    bucketed_table = Workspace(spark).series_table("history")
    batch = make_panel_df(spark, [history.first()])
    by_month = (
        BatchKeys(batch, few_series=0).source_rows(history, bucketed_table).toArrow()
    )
    assert bucketed_table.notes() is None
    by_bucket = BatchKeys(batch).source_rows(history, bucketed_table)
    assert "EqualTo(series" in plan_of(by_bucket) and "monthly_demand" not in plan_of(
        by_bucket
    )
    assert by_month.num_rows > 0
    assert_same_rows(by_bucket, by_month)


def test_bucketed_table_refreshes_when_source_file_is_overwritten(spark, tmp_path):
    bucketed_table = Workspace(spark).series_table("history")
    keys_df = make_panel_df(spark, series_rows([0]))
    for sales in (1, 2):
        staging_dir = write_tables(
            tmp_path / str(sales), monthly_demand=series_rows([sales] * sales)
        )
        shutil.copytree(staging_dir, tmp_path / "data", dirs_exist_ok=True)
        history = Tables(spark, f"{tmp_path}/data").raw("monthly_demand")
        assert values(
            BatchKeys(keys_df).source_rows(history, bucketed_table), "sales"
        ) == [(sales,)]


def test_bucket_count_scales_with_expected_rows(spark, plan_of):
    panel = make_panel_df(spark, series_rows([1, 2]))
    table = (
        Workspace(spark).series_table("long").replace(panel, expected_rows=10_000_000)
    )
    counts_df = table.read_series([("a", "b")]).groupBy("series").count()
    assert "SelectedBucketsCount: 1 out of 20" in plan_of(counts_df)


@pytest.mark.parametrize("crowd", [1, as_known.MAX_LOOKUPS_PER_TASK])
def test_aggregation_groups_by_lookup_and_not_by_month(spark, plan_of, crowd):
    sales_versions = [(i, 10 * i, None, None) for i in range(3)]
    sales_versions += [
        (2, 7, 9, NOON),
        (2, 8, 8, NOON + DAY),
        (2, 6, 7, NOON - DAY),
        (2, 7, 9, NOON),
    ]
    history = spark.createDataFrame(
        [("1:Ar", month(i), *version) for i, *version in sales_versions],
        "series string, date date, sales long, update_id long, known_at timestamp_ntz",
    )
    lookup_times = [NOON - 2 * DAY, NOON - DAY, NOON, NOON + DAY, None]
    lookups_df = spark.createDataFrame(
        [(i, ts, "1:Ar", "A", "r", month(3)) for i, ts in enumerate(lookup_times)] * 2,
        "lookup_id long, asked_at timestamp_ntz, series string, brand string, region string, "
        "date date",
    )
    features_df = as_known.lookup_features_as_of(lookups_df, history, crowd)
    grouping_keys = re.findall(
        r"^Keys \[.*lookup_id.*", plan_of(features_df), re.MULTILINE
    )
    assert grouping_keys and not any(
        "month" in keys or "_groupingexpression" in keys for keys in grouping_keys
    )
    expected = [(i, 3, sales) for i, sales in enumerate([20, 6, 7, 7, 7])]
    assert values(features_df, "lookup_id", "observations", "lag_1") == expected
