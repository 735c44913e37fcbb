"""Align the tokens that two tokenizers produce for the same text, for use in distillation.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Each yields a token-by-byte
incidence matrix, and the product of A's matrix with the transpose of B's has an entry for every
pair of overlapping tokens. Wherever such a pair ends at the same byte offset, both sequences are
split into groups that decode to the same bytes. The product of the group incidence matrices links
all tokens within a group. The texts in a batch are processed as one block-diagonal matrix.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    count_if,
    inline,
    is_valid_utf8,
    lit,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from demandloom.llm import csr
from demandloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    split_batches,
    iter_slices,
)
from demandloom.llm.columns import utf8_bytes
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.tokenization import TOKEN_ID_BYTES, CachingEncoder
from demandloom.operators.joins import salted_join

# Tokens can be linked if they end at the same offset, share a byte, or belong to the same group.
SAME_END, OVERLAP, SHARED_GROUP = LINK_KINDS = ("same_end", "overlap", "shared_group")

# When two tokens end at the same offset, one is a suffix of the other. Vocabularies totalling a
# million bytes therefore produce at most about this many such id pairs, regardless of the corpus.
MAX_BROADCAST_PAIRS = 1 << 20

_ARRAY_COLUMNS = (
    "a_ids",
    "b_ids",
    "link_a",
    "link_b",
    "link_a_ids",
    "link_b_ids",
    "link_weights",
)
_ALIGNMENT_SCHEMA = ", ".join(
    ["doc_id long, groups string", *(f"{name} array<int>" for name in _ARRAY_COLUMNS)]
)
# Per byte of text, tokenization uses tens of bytes of memory and the matrices use hundreds.
_BYTES_PER_ENCODING = 768 << 10
_BYTES_PER_PRODUCT = 256 << 10
_BYTES_PER_CALL = 1 << 10

# Separators in the groups string: before another id, before B's ids, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


class _Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def only_of(self, text_mask: np.ndarray) -> "_Tokens":
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            lengths_to_offsets(counts * text_mask),
        )

    def part(self, text_slice: slice) -> "_Tokens":
        offsets = self.bounds[text_slice.start : text_slice.stop + 1]
        token_slice = slice(offsets[0], offsets[-1])
        return _Tokens(
            self.ids[token_slice], self.sizes[token_slice], offsets - offsets[0]
        )


def align_tokens(
    docs: DataFrame,
    link_kind: str = SAME_END,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both tokenizers and link their tokens.

    Returns ``doc_id``, ``a_ids``, ``b_ids`` and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.
    Links are parallel arrays in token order: the positions ``link_a`` and ``link_b``, the ids at
    those positions, and ``link_weights``, the number of bytes or groups the two tokens share. The
    files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Special-token strings are treated as plain text. A text has no tokens, groups or links if it is
    null, empty or invalid UTF-8, or if either tokenization does not round-trip to the same bytes.
    Long texts are not truncated. Every row is aligned, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces empty output.
    """
    if link_kind not in LINK_KINDS:
        raise ValueError(f"Links are one of {LINK_KINDS}, not '{link_kind}'.")
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_file = b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    file_contents = Path(a_file).read_bytes(), Path(b_file).read_bytes()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"files": file_contents}
    )
    text = col("text")
    prefixed_text = when(is_valid_utf8(text) & (text != ""), concat(lit(" "), text))
    texts_df = docs.select(
        col("doc_id").cast("long"), utf8_bytes(prefixed_text).alias("text")
    )
    return texts_df.mapInArrow(
        partial(_align_batches, tokenizer_broadcast, link_kind), _ALIGNMENT_SCHEMA
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``links`` per ``a_id`` and ``b_id`` to build a vocabulary translation table.

    ``is_best`` flags the most frequent pair for each B id, including ties. Duplicate rows are
    counted each time. Counts are partially aggregated within each task before the shuffle.
    """
    pair_counts_df = (
        aligned_df.select(_explode_links())
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("links"))
    )
    max_count = F.max("links").over(Window.partitionBy("b_id"))
    return pair_counts_df.withColumn("is_best", col("links") == max_count)


def add_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add columns that measure how common each row's links are across the dataset.

    ``n_best`` counts the links whose pair ``is_best`` in ``count_token_pairs``, and ``count_sum``
    sums the pair counts of all the row's links. Both are 0 for null or empty link arrays. The pair
    table is broadcast if it has at most ``max_broadcast_pairs`` rows; otherwise a salted join gives
    the same result. ``aligned_df`` is materialized first, so select only the columns you need. They
    pass through unless they share a name with an added column. Empty input produces empty output.
    """
    scratch = ScratchSpace(aligned_df.sparkSession)
    # Positional names avoid collisions and, unlike struct fields, are pruned before a shuffle.
    aliases = {name: f"_{index}" for index, name in enumerate(aligned_df.columns)}
    rows_df = scratch.store_with_ids(aligned_df.toDF(*aliases.values()), "row_id")
    columns = {name: col(alias).alias(name) for name, alias in aliases.items()}
    link_ids_df = rows_df.select("row_id", columns["link_a_ids"], columns["link_b_ids"])
    pair_counts_df = scratch.store(count_token_pairs(link_ids_df))
    join_keys = ["a_id", "b_id"]
    links_df = link_ids_df.select("row_id", _explode_links())
    if pair_counts_df.count() <= max_broadcast_pairs:
        link_counts_df = links_df.join(broadcast(pair_counts_df), join_keys)
    else:
        link_counts_df = salted_join(links_df, pair_counts_df, join_keys, "row_id")
    support_df = link_counts_df.groupBy("row_id").agg(
        count_if("is_best").alias("n_best"), F.sum("links").alias("count_sum")
    )
    result_df = rows_df.join(scratch.store(support_df).hint("merge"), "row_id", "left")
    scratch.release(pair_counts_df)
    columns |= {name: zeroifnull(name).alias(name) for name in ("n_best", "count_sum")}
    return result_df.select(*columns.values())


def _explode_links() -> Column:
    return inline(arrays_zip("link_a_ids", "link_b_ids")).alias("a_id", "b_id")


def _align_batches(
    shared: Broadcast, kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_PER_ENCODING):
        if "tokenizers" not in shared.value:
            shared.value["tokenizers"] = _Tokenizers(*shared.value["files"])
        tokenizers = shared.value["tokenizers"]
        a, b = tokenizers.encode(batch["text"])
        for text_slice in iter_slices(batch["text"], _BYTES_PER_PRODUCT):
            columns = _build_alignment_columns(
                tokenizers, a.part(text_slice), b.part(text_slice), kind
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][text_slice], **columns})
        # Arrow's memory pool would otherwise retain freed pages, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def _build_alignment_columns(
    tokenizers: "_Tokenizers", a: _Tokens, b: _Tokens, kind: str
) -> dict[str, pa.Array]:
    links, a_group_offsets, b_group_offsets = _link_tokens(a, b, kind)
    link_a = links.rows()
    link_b = links.columns
    link_offsets = links.pointers[a.bounds]
    text_indices = np.repeat(np.arange(len(link_offsets) - 1), np.diff(link_offsets))
    link_columns = {
        "link_a": link_a - a.bounds[text_indices],
        "link_b": link_b - b.bounds[text_indices],
        "link_a_ids": a.ids[link_a],
        "link_b_ids": b.ids[link_b],
        "link_weights": links.values,
    }
    return {
        "groups": tokenizers.written(a, b, a_group_offsets, b_group_offsets),
        "a_ids": _to_list_array(a.ids, a.bounds),
        "b_ids": _to_list_array(b.ids, b.bounds),
        **{
            name: _to_list_array(values, link_offsets)
            for name, values in link_columns.items()
        },
    }


def _link_tokens(
    a: _Tokens, b: _Tokens, kind: str
) -> tuple[csr.CsrMatrix, np.ndarray, np.ndarray]:
    """Return the A-by-B token link matrix and the group offsets into each token sequence."""
    a_incidence = csr.incidence_matrix(lengths_to_offsets(a.sizes))
    b_incidence = csr.incidence_matrix(lengths_to_offsets(b.sizes))
    links = csr.matmul(a_incidence, csr.transpose(b_incidence))
    next_a = links.rows() + 1
    next_b = links.columns + 1
    is_same_end = a_incidence.pointers[next_a] == b_incidence.pointers[next_b]
    a_group_offsets = np.append(0, next_a[is_same_end])
    b_group_offsets = np.append(0, next_b[is_same_end])
    if kind == SAME_END:
        pointers = lengths_to_offsets(is_same_end)[links.pointers]
        links = csr.CsrMatrix(
            pointers, links.columns[is_same_end], links.values[is_same_end], links.width
        )
    elif kind == SHARED_GROUP:
        links = csr.matmul(
            csr.transpose(csr.incidence_matrix(a_group_offsets)),
            csr.incidence_matrix(b_group_offsets),
        )
    return links, a_group_offsets, b_group_offsets


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


class _Tokenizers:
    """Both tokenizers, with a lookup table from token id to bytes for each."""

    def __init__(self, a_definition: bytes, b_model: bytes):
        a_config = {**json.loads(a_definition), "added_tokens": []}
        self._a = CachingEncoder(json.dumps(a_config))
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a_bytes = _decode_byte_level_vocab(a_config["model"]["vocab"])
        self._b_bytes = pa.array(
            [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        )
        self._b_keeps_to_words = not any(
            map(re.compile(rb"[^ ] ").search, self._b_bytes.tolist())
        )
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        self._labels = pa.array(
            [f"{i}{separator}".encode() for i in ids for separator in _SEPARATORS]
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[_Tokens, _Tokens]:
        """Encode with both tokenizers, keeping tokens only for texts that round-trip in both."""
        a, a_valid = _measure_and_verify_tokens(
            self._a_bytes, *self._a.encode(prefixed_texts), prefixed_texts
        )
        b, b_valid = _measure_and_verify_tokens(
            self._b_bytes, *self._b_by_words(prefixed_texts), prefixed_texts
        )
        return a.only_of(a_valid & b_valid), b.only_of(a_valid & b_valid)

    def written(
        self,
        a: _Tokens,
        b: _Tokens,
        a_group_offsets: np.ndarray,
        b_group_offsets: np.ndarray,
    ):
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_separators = np.zeros_like(a.ids)
        b_separators = np.zeros_like(b.ids)
        a_separators[a_group_offsets[1:] - 1] = _SEPARATORS.index("|")
        b_separators[b_group_offsets[1:] - 1] = _SEPARATORS.index(";")
        b_separators[b.bounds[b.bounds > 0] - 1] = _SEPARATORS.index("")
        run_lengths = np.column_stack(
            [np.diff(a_group_offsets), np.diff(b_group_offsets)]
        ).ravel()
        is_a_token = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        label_indices = np.empty(len(is_a_token), np.uint32)
        label_indices[is_a_token] = a.ids * len(_SEPARATORS) + a_separators
        label_indices[~is_a_token] = b.ids * len(_SEPARATORS) + b_separators
        data, offsets = flatten_binary_array(self._labels.take(label_indices))
        return binary_array(data, offsets[a.bounds + b.bounds]).view(pa.string())

    def _b_by_texts(self, prefixed_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Strip the leading space because SentencePiece adds its own.
        piece_ids = [self._b.encode(text[1:].decode()) for text in prefixed_texts]
        return np.fromiter(chain.from_iterable(piece_ids), "<u4"), lengths_to_offsets(
            list(map(len, piece_ids))
        )

    def _b_by_words(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_b_by_texts``, but only once per distinct word if no piece spans two words."""
        if not self._b_keeps_to_words:
            return self._b_by_texts(prefixed_texts.to_pylist())
        data, text_offsets = flatten_binary_array(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[:-1] != ord(" ")) & (data[1:] == ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()

        # Tokenize words in chunks. A word with a trailing space must end its chunk to avoid merging with the next.
        distinct_bytes, distinct_offsets = flatten_binary_array(words.dictionary)
        is_chunk_end = distinct_bytes[distinct_offsets[1:] - 1] == ord(" ")
        is_chunk_end |= np.diff(distinct_offsets // _BYTES_PER_CALL) > 0
        chunks = binary_array(
            distinct_bytes,
            np.unique([0, *distinct_offsets[1:][is_chunk_end], distinct_offsets[-1]]),
        )
        ids, _ = self._b_by_texts(chunks.to_pylist())
        decoded_bytes, token_offsets = flatten_binary_array(self._b_bytes.take(ids))
        if not np.array_equal(decoded_bytes, distinct_bytes):
            return self._b_by_texts(prefixed_texts.to_pylist())
        ids_by_word = binary_array(
            ids, np.searchsorted(token_offsets, distinct_offsets) * TOKEN_ID_BYTES
        )
        ids, id_offsets = flatten_binary_array(ids_by_word.take(words.indices))
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // TOKEN_ID_BYTES,
        )

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()


def _measure_and_verify_tokens(
    vocab_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray, texts: pa.Array
) -> tuple[_Tokens, np.ndarray]:
    """Return the tokens with their byte lengths, and a mask of the texts that round-trip exactly."""
    data, byte_offsets = flatten_binary_array(vocab_bytes.take(ids))
    is_valid = pc.equal(binary_array(data, byte_offsets[offsets]), texts)
    return _Tokens(ids, np.diff(byte_offsets), offsets), is_valid.to_numpy(
        zero_copy_only=False
    )


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> pa.Array:
    """Return the bytes for each id. Printable bytes are stored as is, the rest from U+0100 upward."""
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
    )
    vocab_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        vocab_bytes[token_id] = token.translate(codepoint_to_byte).encode(
            "latin-1", "replace"
        )
    return pa.array(vocab_bytes)
