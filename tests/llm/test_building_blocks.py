"""Tests for helpers shared by several operators."""

import os
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from demandloom.literals import create_local_df
from demandloom.llm import batches, packed
from demandloom.llm.columns import SPANS_TYPE, merge_spans, replace_spans
from demandloom.llm.groups import connected_components, add_group_aggregates
from demandloom.llm.scratch import ScratchSpace
from tests.llm.corpus import components


@settings(deadline=None)
@given(st.lists(st.text("aB é\n\x0b\x1c", max_size=9), min_size=1, max_size=6))
def test_split_words_respects_text_boundaries_and_returns_offsets(texts):
    encoded = [text.encode() for text in texts]
    words = batches.split_words(
        pa.array([b"skipped", *encoded])[1:], batches.IS_NON_SPACE
    )
    actual = list(zip(words.starts, words.values.to_pylist()))
    for text, start, end in zip(encoded, words.bounds, words.bounds[1:]):
        assert actual[start:end] == [
            (m.start(), m[0].lower()) for m in re.finditer(rb"\S+", text)
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(300, 500)), max_size=9
    )
)
def test_packed_records_round_trip(records):
    matrix = np.array(records, np.int64).reshape(-1, 2).T
    assert np.array_equal(packed.unpack(packed.pack(matrix)), matrix)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=4), max_size=9))
def test_mixed_shape_matrices_round_trip_in_one_table(rows):
    matrices = [np.array([row] * (1 + len(row) // 3), np.int64) for row in rows]
    table = packed.to_table(
        (target, -1, matrix) for target, matrix in enumerate(matrices)
    )
    assert table["data"].to_pylist() == [packed.pack(matrix) for matrix in matrices]
    actual = [
        (target, tag, matrix.tolist())
        for target, tag, matrix in packed.from_table(table)
    ]
    assert actual == [
        (target, -1, matrix.tolist()) for target, matrix in enumerate(matrices)
    ]


def test_many_small_partitions_are_packed_in_batches(monkeypatch):
    rng = np.random.default_rng(1)
    calls = []
    byte_planes = packed._byte_planes
    records = rng.integers(0, 2**40, (3, 60_000))
    targets = rng.integers(0, 3000, 60_000)
    monkeypatch.setattr(
        packed, "_byte_planes", lambda x: calls.append(1) or byte_planes(x)
    )
    parts = enumerate(packed.partition_records(records, targets, 3000))
    table = packed.to_table((target, 0, part) for target, part in parts)
    for target, _, part in packed.from_table(table):
        assert np.array_equal(part, records[:, targets == target])
    assert len(table) == 3000 and len(calls) < 50


def test_merges_and_replaces_overlapping_or_adjacent_spans(spark):
    input_spans = [
        {"start": start, "end": end} for start, end in [(7, 8), (1, 4), (2, 3), (4, 5)]
    ]
    df = create_local_df(spark, [(input_spans,), ([],)], f"spans {SPANS_TYPE}")
    merged = df.select(merge_spans(col("spans")).alias("spans"))
    replaced = merged.select(
        "spans", replace_spans(lit(b"01234567"), col("spans"), "-")
    )
    assert [tuple(row) for row in replaced.collect()] == [
        ([(1, 5), (7, 8)], b"0-56-"),
        ([], b"01234567"),
    ]


def test_skewed_key_is_distributed_across_partitions(spark, with_settings):
    df = spark.range(4000).withColumn("key", least("id", lit(5)))
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(shuffle_join_settings):
        skewed_df = add_group_aggregates(df, ["key"], "id", size=count("*")).filter(
            "key = 5"
        )
        partition_counts = (
            skewed_df.groupBy(spark_partition_id(), "size").count().collect()
        )
    assert {size for _, size, _ in partition_counts} == {3995} and len(
        partition_counts
    ) >= 4


@pytest.mark.parametrize("links_per_task", [0, 1000], ids=["shuffled", "in one task"])
def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, links_per_task
):
    chain = np.random.default_rng(0).permutation(12).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(20, 60)),
        (70, 71),
        (71, 70),
    ]
    edges_df = create_local_df(spark, [*edges, (80, 80)], "a long, b long")
    actual = connected_components(
        edges_df, ScratchSpace(spark), links_per_task
    ).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, min(component)) for node, component in expected.items()
    )


def test_scratch_space_deletes_only_its_own_tables(spark):
    scratch = ScratchSpace(spark)
    other = ScratchSpace(spark)
    tables = (
        scratch.store(spark.range(1)),
        scratch.store(spark.range(1)),
        other.store(spark.range(1)),
    )
    paths = [urlparse(table.inputFiles()[0]).path for table in tables]
    scratch.release(tables[2])
    scratch.keep_only(tables[1])
    assert [os.path.exists(path) for path in paths] == [False, True, True]
