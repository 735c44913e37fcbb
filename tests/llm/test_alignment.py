"""Test sparse matmul against dense matmul, and token alignment against tokenizer byte ranges."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandloom.literals import create_local_df
from demandloom.llm import alignment, csr, queries
from tests.llm.corpus import TextGenerator, documents, read_table_rows

FRAGMENTS = [*" \n\t\0\xa0a1.,é語🙂—", "   ", "'s", " the", "=" * 9]
FRAGMENTS += ["<|endoftext|>", "</s>", "<0x41>"]
NO_TOKENS = [None, "", "a\N{LOWER ONE EIGHTH BLOCK}b"]


@pytest.fixture(scope="module")
def tokens_of():
    """Provide a function that returns each tokenizer's tokens as (id, start byte, end byte)."""
    a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    a.encode_special_tokens = True
    b = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )

    def piece_to_bytes(piece):
        text = b.id_to_piece(piece)
        return (
            bytes.fromhex(text[3:5])
            if b.is_byte(piece)
            else text.replace("▁", " ").encode()
        )

    def add_offsets(ids, pieces):
        spans = pairwise(accumulate(map(len, pieces), initial=0))
        return [(token, *span) for token, span in zip(ids, spans)]

    def tokenize(text):
        pieces = b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, pieces)) != f" {text}".encode():
            return [], []
        encoded = a.encode(f" {text}", add_special_tokens=False)
        return add_offsets(encoded.ids, encoded.tokens), add_offsets(
            pieces, map(piece_to_bytes, pieces)
        )

    return tokenize


def get_alignment_groups(a, b):
    """Return each alignment group as a pair of token index ranges, one for A and one for B."""
    shared_ends = {end for *_, end in a} & {end for *_, end in b}
    bounds = [
        [0, *(n for n, (*_, end) in enumerate(side, 1) if end in shared_ends)]
        for side in (a, b)
    ]
    return [
        (range(*a_span), range(*b_span))
        for a_span, b_span in zip(*map(pairwise, bounds))
    ]


def written(a, b):
    def join_ids(tokens, positions):
        return ",".join(str(tokens[position][0]) for position in positions)

    return ";".join(
        f"{join_ids(a, a_range)}|{join_ids(b, b_range)}"
        for a_range, b_range in get_alignment_groups(a, b)
    )


def brute_force_links(a, b, kind):
    if kind == alignment.SHARED_GROUP:
        return [
            (i, j, 1)
            for a_range, b_range in get_alignment_groups(a, b)
            for i in a_range
            for j in b_range
        ]
    return [
        (i, j, overlap)
        for i, (_, a_start, a_end) in enumerate(a)
        for j, (_, b_start, b_end) in enumerate(b)
        if (overlap := min(a_end, b_end) - max(a_start, b_start)) > 0
        and (kind == alignment.OVERLAP or a_end == b_end)
    ]


def to_csr(dense):
    rows, columns = dense.nonzero()
    indptr = np.searchsorted(rows, np.arange(len(dense) + 1))
    return csr.CsrMatrix(indptr, columns, dense[rows, columns], dense.shape[1])


def csr_equals_dense(sparse, dense):
    return all(
        np.array_equal(actual, expected)
        for actual, expected in zip(sparse, to_csr(dense))
    )


@settings(deadline=None, max_examples=200)
@given(shape=st.tuples(*[st.integers(0, 9)] * 3), seed=st.integers(0, 999))
def test_sparse_matmul_and_transpose_match_dense(shape, seed):
    rng = np.random.default_rng(seed)
    left, right = (rng.choice([0, 0, 0, 1, 3], size) for size in (shape[:2], shape[1:]))
    assert csr_equals_dense(csr.matmul(to_csr(left), to_csr(right)), left @ right)
    assert csr_equals_dense(csr.transpose(to_csr(left)), left.T)


def test_multi_block_matmul_matches_dense():
    rng = np.random.default_rng(4)
    left = rng.choice([0, 0, 2], (40_000, 5))
    right = rng.choice([0, 1], (5, 6))
    assert csr_equals_dense(csr.matmul(to_csr(left), to_csr(right)), left @ right)


@pytest.mark.parametrize("kind", alignment.LINK_KINDS)
def test_links_match_brute_force_byte_range_comparison(spark, tokens_of, kind):
    generator = TextGenerator(6)
    texts = [
        "".join(generator.choices(FRAGMENTS, k=generator.randint(1, 12)))
        for _ in range(300)
    ]
    texts += [
        generator.text(40, language) for language in ("north", "south", "east")
    ] + NO_TOKENS
    generator.shuffle(texts)
    docs = documents(spark, list(enumerate(texts)), "groups", "a_ids")
    for text, row in zip(
        texts, sorted(alignment.align_tokens(docs, kind).collect()), strict=True
    ):
        a, b = tokens_of(text)
        assert [row.a_ids, row.b_ids] == [
            [token for token, *_ in side] for side in (a, b)
        ]
        assert list(zip(row.link_a, row.link_b, row.link_weights)) == brute_force_links(
            a, b, kind
        )
        assert row.link_a_ids == [row.a_ids[i] for i in row.link_a]
        assert row.link_b_ids == [row.b_ids[j] for j in row.link_b]
        assert row.groups == written(a, b)


@pytest.fixture(scope="module")
def tokenizers():
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return alignment._Tokenizers(
        *((tokenizer_dir / name).read_bytes() for name in names)
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6
    )
)
def test_word_deduplication_preserves_token_ids(tokenizers, tokens_of, texts):
    encoded = tokenizers.encode(
        pa.array([text and f" {text}" for text in texts], pa.binary())
    )
    for actual, expected in zip(encoded, zip(*map(tokens_of, texts))):
        ids = [
            token_ids.tolist()
            for token_ids in np.split(actual.ids, actual.bounds[1:-1])
        ]
        assert ids == [[token for token, *_ in tokens] for tokens in expected]


def test_aligns_long_text_null_id_and_duplicate_rows(spark, tokens_of):
    rows = [
        (None, TextGenerator(7).text(200_000)),
        (1, "twice"),
        (1, "twice"),
        (2, "a" * 5000),
    ]
    actual = (
        alignment.align_tokens(documents(spark, rows))
        .select("doc_id", "groups")
        .collect()
    )
    expected = [(doc_id, written(*tokens_of(text))) for doc_id, text in rows]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_no_link_support_for_untokenizable_text_or_empty_input(spark):
    # The last text is deliberately invalid UTF-8.
    invalid_df = spark.range(9, 10).select("id", unhex(lit("61ff")).cast("string"))
    docs = documents(spark, list(enumerate(NO_TOKENS))).union(invalid_df)
    result = alignment.add_link_support(alignment.align_tokens(docs))
    actual = result.select("groups", F.size("a_ids"), "n_best", "count_sum").collect()
    assert actual == [("", 0, 0, 0)] * 4
    assert alignment.add_link_support(
        alignment.align_tokens(documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast_pairs", [0, 100])
def test_tied_pairs_all_count_as_best_with_and_without_broadcast(
    spark, max_broadcast_pairs
):
    links = [([1, 2, 3], [7, 7, 7]), ([1, 2, 3], [7, 7, 8]), ([], []), (None, None)]
    rows = [(n, *pair, "old", "mine") for n, pair in enumerate(links)]
    schema = "row_id int, link_a_ids array<int>, link_b_ids array<int>, n_best string, row string"
    result = alignment.add_link_support(
        create_local_df(spark, rows, schema), max_broadcast_pairs
    )
    actual = sorted(result.select("row_id", "n_best", "count_sum", "row").collect())
    assert actual == [
        (0, 2, 5, "mine"),
        (1, 3, 5, "mine"),
        (2, 0, 0, "mine"),
        (3, 0, 0, "mine"),
    ]


def test_unused_link_columns_are_not_shuffled(spark, plan_of):
    result = alignment.add_link_support(
        alignment.align_tokens(documents(spark, [(1, "some text")]))
    )
    assert "array" not in plan_of(result.select("doc_id", "n_best"))


def test_rejects_unknown_link_kind(spark):
    with pytest.raises(ValueError, match="Links are one of"):
        alignment.align_tokens(documents(spark, []), "nearest")


def test_job_matches_corpus_wide_reference_counts(spark, small_dir, tokens_of):
    tokens_by_doc = {
        row["doc_id"]: tokens_of(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    links = {
        doc_id: [
            (a[a_range[-1]][0], b[b_range[-1]][0])
            for a_range, b_range in get_alignment_groups(a, b)
        ]
        for doc_id, (a, b) in tokens_by_doc.items()
    }
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_expected_row(doc_id):
        (a, b), pairs = tokens_by_doc[doc_id], links[doc_id]
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        digest = hashlib.sha256(written(a, b).encode()).hexdigest() if a else ""
        count_sum = sum(map(counts.get, pairs))
        return doc_id, len(a), len(b), len(pairs), len(pairs), n_best, count_sum, digest

    actual = queries.token_alignment(spark, small_dir).collect()
    assert sorted(actual) == sorted(map(build_expected_row, tokens_by_doc))
