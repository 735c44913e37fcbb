"""Test that row numbers, running totals, medians and joins are independent of partitioning."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from demandloom.literals import create_local_df
from demandloom.operators import joins, ordering
from tests.building import values


@pytest.fixture(autouse=True, params=["broadcast", "shuffle"])
def many_blocks(request, with_settings, monkeypatch):
    """Disable AQE partition coalescing and run each test with and without broadcast joins."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with with_settings(settings):
        yield


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    groups = rng.choices(["hot", "warm", "cold"], [12, 3, 1], k=400)
    return [
        (group, row_id, rng.randint(-5, 9))
        for row_id, group in enumerate([*groups, "single"])
    ]


@pytest.fixture
def rows(spark, records):
    return create_local_df(spark, records, "team string, id int, amount int")


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_row_numbers_match_window_function(rows, groups):
    order = [desc("amount"), "id"]
    window = Window.partitionBy(*groups)
    position = row_number().over(window.orderBy(*order))
    group_size = count("*").over(window)
    expected = rows.select("id", position, group_size).collect()
    numbered_df = ordering.number_rows(rows, order, groups)
    assert values(numbered_df, "id", "position", "group_size") == sorted(
        map(tuple, expected)
    )


def test_numbered_rows_are_sorted_across_partitions(rows):
    numbered_df = ordering.number_rows(rows, ["id"])
    partition_positions = numbered_df.select(spark_partition_id(), "position").collect()
    assert len({partition for partition, _ in partition_positions}) > 4
    assert [position for _, position in partition_positions] == list(range(1, 402))


def test_running_totals_match_window_function(rows):
    window = Window.partitionBy("team")
    amount_sum = F.sum("amount")
    expected = rows.select(
        "id", amount_sum.over(window.orderBy("id")), amount_sum.over(window)
    )
    totals_df = ordering.running_totals(rows, ["id"], ["amount"], ["team"])
    actual = values(totals_df, "id", "amount_so_far", "amount_total")
    assert actual == sorted(map(tuple, expected.collect()))


def test_medians_are_exact(rows, records):
    teams = sorted({team for team, _, _ in records})
    amounts = [
        [amount for name, _, amount in records if name == team] for team in teams
    ]
    medians = ordering.exact_medians(rows, "amount", ["team"], row_id="id")
    assert values(medians, "team", "median") == list(
        zip(teams, map(statistics.median, amounts))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    left_df = rows.withColumn("team", nullif("team", lit("cold")))
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("unasked", 4)]
    right_df = create_local_df(spark, right_rows, "team string, n int")
    salted_df = joins.salted_join(left_df, right_df, ["team"], "id", how)
    assert values(salted_df, "id", "n") == values(
        left_df.join(right_df, "team", how), "id", "n"
    )
