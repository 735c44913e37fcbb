"""Minimizer-based prefiltering of text that is unique to one document (Schleimer et al., 2003).

Identical windows have the same minimizer: the minimum hash of their shorter substrings. A window
whose minimizer occurs in no other text is therefore unique, and checking this takes only about one
record per seven windows. Local hash minima also provide content-defined chunk boundaries for the
remaining text, so near-duplicates split into identical chunks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.llm import packed
from demandloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    combine_hashes,
    flatten_binary_array,
    ranges,
    find_run_offsets,
    split_batches,
)

TEXT_SPAN_SCHEMA = "text_id long, start long, end long"

_RECORDS_PER_GROUP = 1 << 19
_SLICE_BYTES = 4 << 20
_CACHE_BLOCK_BYTES = 64 << 10
_CHUNKING_SLICE_BYTES = 256 << 10
_SHARED, _UNKNOWN = range(2)
_TEXT, _START, _WINDOWS, _HASH = range(4)


def hash_windows(
    data: np.ndarray, width: int, positions: np.ndarray | slice
) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each position, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    words64 = np.ndarray(len(data) + width, "<u8", padded, strides=(1,))
    words64 = words64 & np.uint64((1 << 8 * min(width, 8)) - 1)
    offsets = [*range(0, width - 8, 8), max(width - 8, 0)]
    return combine_hashes(words64[offset:][positions] for offset in offsets)


def find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return spans (``text_id``, ``start``, ``end``) covering every window found in multiple texts.

    ``texts`` must be materialized and have ``text_id``, ``size`` and ``bytes`` columns, with at
    least ``width`` bytes per row. Spans within a text are neither overlapping nor adjacent.
    """
    substring = math.ceil(width * 3 / 4)
    estimated_records = (
        (texts.agg(F.sum("size")).first()[0] or 0) * 2 / (width - substring + 2)
    )
    groups = max(1, math.ceil(estimated_records / _RECORDS_PER_GROUP))
    minimizers = texts.select("text_id", "bytes").mapInArrow(
        partial(_partition_minimizers, width, substring, groups), packed.SCHEMA
    )
    shared_runs = packed.flat_map_groups(minimizers, partial(_emit_shared_runs, groups))
    return packed.flat_map_groups(
        shared_runs, partial(_merge_runs, width), TEXT_SPAN_SCHEMA
    )


def chunk_by_content(df: DataFrame, width: int) -> DataFrame:
    """Split each row's ``bytes`` into overlapping chunks, with each window in exactly one chunk.

    A chunk starts at a window whose hash is a local minimum (Bjørner et al., 2010). Texts with a
    common passage therefore share its interior chunks, however they differ elsewhere. Rows must
    have at least ``width`` bytes. ``start`` is adjusted per chunk, and other columns are copied.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _CHUNKING_SLICE_BYTES):
            data, bounds = flatten_binary_array(batch["bytes"])
            starts = np.union1d(_local_minima(data, bounds, width), bounds[:-1])
            rows = np.searchsorted(bounds, starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(data)) + width - 1, bounds[rows + 1]
            )
            columns = dict(zip(batch.schema.names, batch.columns))
            columns = {
                name: column.take(rows)
                for name, column in columns.items()
                if name != "bytes"
            }
            columns["start"] = (
                columns["start"].to_numpy() + starts - bounds[rows]
            ).astype("i4")
            columns["bytes"] = binary_array(
                data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
            )
            yield pa.record_batch(columns, schema=batch.schema)

    return df.mapInArrow(chunk_batches, df.schema)


def _local_minima(data: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of windows whose hash is the leftmost minimum within a fixed radius.

    The radius is small enough that windows from different texts are never compared.
    """
    radius = max(width * 3 // 4, 1)
    sentinel = np.iinfo(np.uint64).max
    padded = np.full(len(data) + 2 * radius, sentinel, np.uint64)
    hashes = padded[radius:-radius]
    hashes[:] = hash_windows(data, width, slice(len(data)))
    hashes[bounds[1:, None] - np.arange(1, width)] = sentinel
    minima = _sliding_minima(padded, radius)
    return np.flatnonzero(
        (hashes < minima[: len(data)]) & (hashes <= minima[radius + 1 :])
    )


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_minimizers(
    batch: pa.RecordBatch, width: int, substring: int
) -> np.ndarray:
    """Return one record for each run of consecutive windows with the same minimizer."""
    data, bounds = flatten_binary_array(batch["bytes"])
    minimizers = _sliding_minima(
        hash_windows(data, substring, slice(len(data))), width - substring + 1
    )
    ends = bounds[1:] - width + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_run_offsets(minimizers)] = is_boundary[bounds] = is_boundary[
        ends
    ] = True
    run_offsets = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(run_offsets, bounds))
    )
    in_bounds = run_offsets[:-1] < ends[rows]
    starts = run_offsets[:-1][in_bounds]
    rows = rows[in_bounds]
    window_counts = np.diff(run_offsets)[in_bounds]
    hashes = (combine_hashes([minimizers[starts]]) >> np.uint64(1)).view(np.int64)
    return np.array(
        [
            batch["text_id"].to_numpy()[rows],
            starts - bounds[rows],
            window_counts,
            hashes,
        ]
    )


def _sort_and_flag_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by hash and a mask of those whose hash occurs in another text."""
    records = records.take(packed.sort_order(records[_HASH]), axis=1)
    offsets = find_run_offsets(records[_HASH])
    text_ids = records[_TEXT]
    is_shared = np.minimum.reduceat(text_ids, offsets[:-1]) < np.maximum.reduceat(
        text_ids, offsets[:-1]
    )
    return records, np.repeat(is_shared, np.diff(offsets))


def _partition_minimizers(
    width: int, substring: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute minimizers and partition them into groups by hash.

    A minimizer already shared within a slice is resolved locally, and its group only receives two
    marker records with no windows. This avoids skew when much of the corpus repeats one passage.
    """
    for batch in split_batches(batches, "bytes", _SLICE_BYTES):
        cache_blocks = split_batches([batch], "bytes", _CACHE_BLOCK_BYTES)
        records = np.hstack(
            [_compute_minimizers(block, width, substring) for block in cache_blocks]
        )
        # Truncate each hash to its group id plus 32 bits. Collisions only add false positives.
        records[_HASH] %= groups << 32
        records, is_shared = _sort_and_flag_shared(records)
        shared = records[:, is_shared]
        markers = np.repeat(shared[:, find_run_offsets(shared[_HASH])[:-1]], 2, axis=1)
        markers[_TEXT, ::2] += 1
        markers[_WINDOWS] = 0
        outgoing = np.hstack([records[:, ~is_shared], markers])
        target_groups = outgoing[_HASH] >> 32
        outgoing[_HASH] &= 0xFFFFFFFF
        partitions = enumerate(
            packed.partition_records(outgoing, target_groups, groups)
        )
        rows = [(group, _UNKNOWN, part) for group, part in partitions if part.size]
        rows.append(
            (hash((batch["text_id"][0].as_py(),)) % groups, _SHARED, shared[:_HASH])
        )
        yield from packed.to_table(rows).to_batches()


def _emit_shared_runs(
    groups: int, group: int, received: packed.TaggedMatrices
) -> Iterator[packed.Row]:
    """Emit the runs of windows whose minimizer is shared, repartitioned by text id."""
    shared_runs = [records for tag, records in received if tag == _SHARED]
    del received[: len(shared_runs)]
    if received:
        records, is_shared = _sort_and_flag_shared(packed.concat_received(received)[1])
        shared_runs.append(records[:_HASH, is_shared & (records[_WINDOWS] > 0)])
    runs = np.hstack(shared_runs)
    target_groups = combine_hashes([runs[_TEXT].astype(np.uint64)]) % np.uint64(groups)
    partitions = enumerate(
        packed.partition_records(runs, target_groups.astype(np.int64), groups)
    )
    return ((target, group, part) for target, part in partitions if part.size)


def _merge_runs(width: int, group: int, received: packed.TaggedMatrices) -> pa.Table:
    runs = packed.concat_received(received)[1]
    text_ids, starts, window_counts = runs.take(
        packed.sort_order(runs[_TEXT], runs[_START]), axis=1
    )
    ends = starts + window_counts + width - 1
    is_boundary = (text_ids[1:] != text_ids[:-1]) | (starts[1:] > ends[:-1])
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    return pa.table(
        {"text_id": text_ids[is_first], "start": starts[is_first], "end": ends[is_last]}
    )
