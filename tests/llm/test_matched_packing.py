"""Test large-item packing against the tokenizer, a sequential packer and brute-force matching."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandloom.literals import create_local_df
from demandloom.llm import matched_packing, packing, queries
from tests.llm.corpus import TextGenerator, documents, read_table_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def split_into_chunks(ids, window):
    """Return the start offset and token IDs of each chunk, with any partial chunk first."""
    ends = range(len(ids), 0, -window)[::-1]
    return [(max(end - window, 0), ids[max(end - window, 0) : end]) for end in ends]


def reference_packing(lengths, window):
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining and 3 * remaining[0] > window:
        sequences.append([remaining.pop(0)])
        candidate_lengths = [
            n for n in remaining if window < 3 * n and sequences[-1][0] + n <= window
        ]
        if candidate_lengths:
            remaining.remove(candidate_lengths[0])
            sequences[-1].append(candidate_lengths[0])
    for length in remaining:
        candidate_sequences = [
            sequence for sequence in sequences if sum(sequence) + length <= window
        ]
        if candidate_sequences:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def get_planned_sequences(lengths, window):
    """Expand the packing plan into sequences, asserting that offsets are contiguous."""
    sequences = defaultdict(list)
    next_rank = Counter()
    for slots in matched_packing.plan_slots(Counter(lengths), window):
        assert slots.first_rank == next_rank[slots.length]
        next_rank[slots.length] = slots.last_rank + 1
        for index in range(slots.last_rank - slots.first_rank + 1):
            sequence = sequences[slots.first_sequence + index // slots.each]
            assert (
                sum(sequence) == slots.first_offset + index % slots.each * slots.length
            )
            sequence.append(slots.length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def brute_force_max_pairs(lengths, window):
    if len(lengths) < 2:
        return 0
    first, *rest = lengths
    subproblems = (
        rest[:i] + rest[i + 1 :]
        for i, other in enumerate(rest)
        if first + other <= window
    )
    return max(
        [
            brute_force_max_pairs(rest, window),
            *(
                1 + brute_force_max_pairs(remaining, window)
                for remaining in subproblems
            ),
        ]
    )


@settings(deadline=None, max_examples=300)
@given(lengths=st.lists(st.integers(1, 30), max_size=80), window=st.integers(30, 40))
def test_plan_matches_reference_packing(lengths, window):
    assert get_planned_sequences(lengths, window) == reference_packing(lengths, window)


@settings(deadline=None, max_examples=200)
@given(lengths=st.lists(st.integers(11, 22), max_size=8))
def test_plan_minimizes_sequence_count_for_large_chunks(lengths):
    assert len(get_planned_sequences(lengths, 30)) == len(
        lengths
    ) - brute_force_max_pairs(lengths, 30)


def test_chunk_of_exactly_one_third_of_window_is_small():
    assert get_planned_sequences([10, 10, 10, 11, 11, 11], 30) == [
        [11, 11],
        [11, 10],
        [10, 10],
    ]


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(3).integers(1, 2 * 10**9, 1024).tolist()
    plan = matched_packing.plan_slots(dict(enumerate(counts, 1)), 1024)
    assert sum(slots.last_rank - slots.first_rank + 1 for slots in plan) == sum(counts)
    assert len(plan) < 10_000


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    generator = TextGenerator(5)
    rows = [(n, generator.text(generator.randint(1, 30))) for n in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, "twice"),
        (32, "twice"),
        (None, generator.text(3000, "east")),
    ]
    rows += [(33, " the" * 47), (34, " the" * 48), (35, " the" * 95)]
    chunks_df = matched_packing.chunk_from_end(
        documents(spark, rows, "length", "piece"), window=48
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(
        matched_packing.pack(chunks_df, 48), 48
    ).collect():
        *chunks, _ = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual.update(zip(sequence.doc_ids, map(tuple, chunks)))
        assert sequence.n_tokens <= 48
    expected = ((doc_id, split_into_chunks(ids_of(text), 48)) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, tuple(ids)) for doc_id, chunks in expected for _, ids in chunks
    )


def test_pack_is_independent_of_partitioning_and_handles_column_name_collisions(spark):
    rows = [(n, 3 + n % 2 * 4, "mine", None, "old") for n in range(200)]
    chunks_df = create_local_df(
        spark, rows, "id long, length long, rank string, lot int, offset string"
    )
    baseline, repartitioned = (
        sorted(matched_packing.pack(chunks_df.repartition(n), 10).collect())
        for n in (1, 7)
    )
    assert baseline == repartitioned and {(row.rank, row.lot) for row in baseline} == {
        ("mine", None)
    }
    assert {(row.length, row.offset) for row in baseline} == {(7, 0), (3, 7)}


def test_empty_input_returns_no_chunks(spark):
    assert matched_packing.pack(
        matched_packing.chunk_from_end(documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 1024"):
        matched_packing.pack(create_local_df(spark, [(length,)], "length long"))


def test_job_packs_all_chunks_contiguously_with_high_utilization(
    spark, small_dir, ids_of
):
    expected = [
        (row["doc_id"], chunk_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row in read_table_rows(small_dir, "documents")
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(ids_of(row["text"]), 1024)
        )
    ]
    actual = queries.large_item_packing(spark, small_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = Counter()
    for chunk in actual:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    expected_sequences = reference_packing([chunk.length for chunk in actual], 1024)
    assert sequence_lengths == dict(enumerate(map(sum, expected_sequences)))
    assert sequence_lengths.total() > 0.97 * 1024 * len(sequence_lengths)
