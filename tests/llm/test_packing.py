"""Test tokenization and packing against the reference tokenizer and sequential best-fit packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandloom.literals import create_local_df
from demandloom.llm import packing, queries, tokenization
from tests.llm.corpus import TextGenerator, documents, read_table_rows


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer_definition(request.param)
    return tokenization.CachingEncoder(definition), Tokenizer.from_str(definition)


FRAGMENTS = [*" \n\t\x1c\x85\xa0 　a1.é語🙂—", "  ", "'s", " the", "<|endoftext|>"]


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_plan_matches_sequential_best_fit_decreasing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = max(
            (used for used in expected_lengths if used + length <= 20), default=0
        )
        if best_fit:
            expected_lengths.remove(best_fit)
        expected_lengths.append(best_fit + length)
    planned_lengths = Counter()
    for step in packing.best_fit_decreasing(histogram, 20):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.pieces // step.each
        ):
            assert planned_lengths[sequence_id] == step.free_from
            planned_lengths[sequence_id] += step.each * step.length
    assert sorted(planned_lengths.values()) == sorted(expected_lengths) and sorted(
        planned_lengths
    ) == list(range(len(expected_lengths)))


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(11).integers(1, 2 * 10**9, 1024).tolist()
    plan = list(packing.best_fit_decreasing(dict(enumerate(counts, 1)), 1024))
    assert sum(step.pieces for step in plan) == sum(counts) and len(plan) < 10_000


def test_assembled_sequences_preserve_all_document_tokens(spark, ids_of):
    generator = TextGenerator(12)
    rows = [(n, generator.text(generator.randint(1, 30))) for n in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, "twice"),
        (32, "twice"),
        (None, generator.text(3000, "east")),
    ]
    chunks_df = tokenization.tokenize_and_chunk(
        documents(spark, rows, "length", "ids"), window=48
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(
        packing.pack(chunks_df, 48), 48, pad_id=9
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual.update(zip(sequence.doc_ids, map(tuple, chunks)))
        is_power_of_two = sequence.n_tokens.bit_count() == 1
        assert padding.tolist() == (
            [] if is_power_of_two else [9] * (48 - sequence.n_tokens)
        )
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 48]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 48)
    )


def test_pack_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        packing.pack(tokenization.tokenize_and_chunk(documents(spark, []))).count() == 0
    )
    with pytest.raises(ValueError, match="between 1 and 1024"):
        packing.pack(
            create_local_df(
                spark, [(1, 0, 1025)], "doc_id long, start long, length long"
            )
        )


def test_job_packs_chunks_contiguously_with_high_utilization(spark, small_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    sequence_lengths = defaultdict(int)
    for chunk in queries.best_fit_packing(spark, small_dir).orderBy("offset").collect():
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.97 * 1024 * len(sequence_lengths)
    )
