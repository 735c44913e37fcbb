"""Tokenize documents and split the token ids into chunks that fit a training window."""

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from demandloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    ranges,
    split_batches,
    iter_slices,
)
from demandloom.llm.columns import utf8_bytes

DEFAULT_WINDOW_SIZE = 1024
TOKEN_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORD_CACHE_SIZE = 400_000
_BYTES_PER_CALL = 16 << 10
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_COMMA_OR_PERIOD = np.isin(np.arange(256), list(b",."))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = DEFAULT_WINDOW_SIZE,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into full windows and a remainder.

    Returns one row per chunk with ``doc_id``, the chunk's ``start`` and ``length`` in tokens,
    ``doc_tokens``, and ``ids`` packed as little-endian uint32 values. ``tokenizer_file`` is a
    ``tokenizers`` JSON file and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. It is
    broadcast, so executors do not need a local copy.

    Null or empty text produces a single chunk containing only ``end_id``, and long text is never
    truncated. Every row is tokenized, including duplicates and rows with a null id. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )
    text_col = utf8_bytes(make_valid_utf8("text")).alias("text")
    texts_df = docs.select(col("doc_id").cast("long"), text_col)
    return texts_df.mapInArrow(
        partial(_chunk_batches, shared, window, end_id), _CHUNK_SCHEMA
    )


def _chunk_batches(
    shared: Broadcast, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        # Workers reuse the broadcast value across tasks, so storing the encoder there keeps its cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["json"])
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_array(
                    ids_with_eos, lengths_to_offsets(lengths) * TOKEN_ID_BYTES
                ),
            }
        )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word for plain byte-level tokenizers.

    These tokenizers never merge across the space before a word, or merge a letter with a comma or
    period, so a text's ids are the concatenation of its words' ids. Other tokenizers bypass the
    cache and encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = self._splits_at_spaces()
        self._known: dict[bytes, bytes] = {}
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_words:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE.take(
            data[1:]
        )
        is_boundary[1:-1] |= _IS_ASCII_LETTER.take(
            data[:-1]
        ) & _IS_COMMA_OR_PERIOD.take(data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // TOKEN_ID_BYTES,
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            while len(self._known) > _WORD_CACHE_SIZE // 2:
                self._known.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in words if word not in self._known]
        for word in cache_misses:
            if (
                len(word) < 2
                or word[0] != ord(" ")
                or _IS_WHITESPACE_LEAD_BYTE[word[1]]
            ):
                self._known[word] = self._ids(word).tobytes()
        space_prefixed = [word for word in cache_misses if word not in self._known]
        for batch_slice in iter_slices(
            pa.array(space_prefixed, pa.binary()), _BYTES_PER_CALL
        ):
            self._learn_together(space_prefixed[batch_slice])
        return pa.array([self._known[word] for word in words], pa.binary())

    def _learn_together(self, words: list[bytes]) -> None:
        """Tokenize space-prefixed words in one call, split the ids by byte offset, and cache them."""
        ids = self._ids(b"".join(words))
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        offsets = (
            np.searchsorted(
                token_offsets, lengths_to_offsets([len(word) for word in words])
            )
            * TOKEN_ID_BYTES
        )
        data, offsets = ids.tobytes(), offsets.tolist()
        self._known.update(
            zip(words, (data[start:end] for start, end in zip(offsets, offsets[1:])))
        )

    def _splits_at_spaces(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and required_config.items() <= config.items()
            and all(
                token.content.isascii() and set(" ,.").isdisjoint(token.content)
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
