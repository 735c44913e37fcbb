"""Utilities for processing Arrow text batches as flat NumPy arrays in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

ASCII_LOWER_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
IS_LETTER = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])
IS_ALPHANUMERIC = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine a sequence of uint64 arrays element-wise into 64-bit hashes."""
    state = np.uint64(0x9E3779B97F4A7C15)
    for array in arrays:
        state ^= array
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(32)
    return state


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its offsets. Values must be non-null."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, len(texts) + texts.offset + 1
    )[texts.offset :]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    """Split texts into maximal runs of ``is_word_byte`` bytes, ASCII-lowercased, with byte positions."""
    data, text_offsets = flatten_binary_array(texts)
    word_mask = is_word_byte.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
    word_offsets = np.searchsorted(starts, text_offsets)
    values = binary_array(
        ASCII_LOWER_TABLE.take(data[word_mask]), lengths_to_offsets(lengths)
    )
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return Words(values, word_offsets, relative_starts, lengths)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` each, without splitting a text."""
    boundaries = find_run_offsets(
        flatten_binary_array(texts)[1][:-1] // target_bytes
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in the given binary column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch[column], target_bytes)
        )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
):
    """Create an Arrow UDF that applies ``func`` to slices of a binary column and any extra columns."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], target_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
