"""Pack many small integer records into one Spark row, for shuffles with a record per text byte.

A packed table has the columns ``target`` (the destination group), ``tag`` (the row's source or
content type) and ``data``: a serialized matrix with one row per field and one column per record.
Each field is stored in only as many bytes as its value range requires.

In an all-to-all shuffle, rows get smaller as the data grows. Small rows are therefore packed and
unpacked in batches, so that the cost scales with the number of records rather than rows.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "target long, tag long, data binary"
_ARROW_SCHEMA = pa.schema(
    {"target": pa.int64(), "tag": pa.int64(), "data": pa.binary()}
)
# Limit the number of values per batch so that a batch fits in the CPU cache.
_MAX_VALUES_PER_BATCH = 1 << 15

Row = tuple[int, int, np.ndarray]
TaggedMatrices = list[tuple[int, np.ndarray]]


def pack(matrix: np.ndarray) -> bytes:
    """Serialize an int64 matrix as each field's minimum plus the byte planes of its deltas."""
    bases = matrix.min(axis=1) if matrix.size else np.zeros(len(matrix), np.int64)
    deltas = np.subtract(matrix, bases[:, None], order="C")
    used_bits = np.bitwise_or.reduce(deltas, axis=1)
    planes = _byte_planes(deltas)[_byte_planes(used_bits[:, None])[:, :, 0] > 0]
    return b"".join(
        [np.array(matrix.shape, np.int64), bases, used_bits, planes.tobytes()]
    )


def unpack(data: bytes) -> np.ndarray:
    """Deserialize a matrix written by ``pack``."""
    n_fields, n_records = np.frombuffer(data, np.int64, 2).tolist()
    bases, used_bits = np.frombuffer(data, np.int64, 2 * n_fields, 16).reshape(
        2, n_fields, 1
    )
    matrix = np.zeros((n_fields, n_records), np.int64)
    mask = _byte_planes(used_bits)[:, :, 0] > 0
    planes = np.frombuffer(data, np.uint8)[16 * (n_fields + 1) :]
    _byte_planes(matrix)[mask] = planes.reshape(np.count_nonzero(mask), n_records)
    matrix += bases
    return matrix


def _pack_batch(matrices: Sequence[np.ndarray]) -> list[bytes]:
    """Serialize each matrix of a non-empty batch from ``_batch_by_shape`` in ``pack`` format."""
    if len(matrices) == 1:
        return [pack(matrices[0])]
    shapes = np.array([matrix.shape for matrix in matrices], np.int64)
    bounds = np.append(0, shapes[:, 1].cumsum())
    deltas = _concat_matrices(matrices)
    bases = np.minimum.reduceat(deltas, bounds[:-1], axis=1)
    deltas -= np.repeat(bases, shapes[:, 1], axis=1)
    used_bits = np.bitwise_or.reduceat(deltas, bounds[:-1], axis=1).T
    batch_mask, row_masks = _used_byte_planes(used_bits)
    planes = _byte_planes(deltas)[batch_mask]
    headers = np.hstack([shapes, bases.T, used_bits])
    return [
        header.tobytes() + planes[mask, start:end].tobytes()
        for header, mask, (start, end) in zip(
            headers, row_masks, pairwise(bounds.tolist())
        )
    ]


def _unpack_batch(buffers: Sequence[pa.Buffer]) -> list[np.ndarray]:
    """Deserialize a batch of matrices written by ``_pack_batch``."""
    if len(buffers) == 1:
        return [unpack(buffers[0])]
    n_fields, buffers = _read_shape(buffers[0])[0], [
        np.frombuffer(buf, np.uint8) for buf in buffers
    ]
    header_size = 16 * (n_fields + 1)
    headers = np.array([buf[:header_size] for buf in buffers]).view(np.int64)
    sizes, (bases, used_bits) = headers[:, 1], np.hsplit(headers[:, 2:], 2)
    bounds, (batch_mask, row_masks) = [0, *sizes.cumsum().tolist()], _used_byte_planes(
        used_bits
    )
    planes = np.zeros((row_masks.shape[1], bounds[-1]), np.uint8)
    for buf, mask, (start, end) in zip(buffers, row_masks, pairwise(bounds)):
        planes[mask, start:end] = buf[header_size:].reshape(-1, end - start)
    matrix = np.zeros((n_fields, bounds[-1]), np.int64)
    _byte_planes(matrix)[batch_mask] = planes
    matrix += np.repeat(bases.T, sizes, axis=1)
    return [matrix[:, start:end] for start, end in pairwise(bounds)]


def _batch_by_shape(items: Iterable, get_shape: Callable) -> Iterator[list]:
    """Batch consecutive small items with equal field counts; yield large or empty items alone."""
    batch, capacity, batch_n_fields = [], 0, None
    for item in items:
        n_fields, n_records = get_shape(item)
        n_values = n_fields * n_records
        if not 0 < n_values <= _MAX_VALUES_PER_BATCH // 8:
            n_values = _MAX_VALUES_PER_BATCH
        if n_fields != batch_n_fields or n_values > capacity:
            if batch:
                yield batch
            batch = []
            capacity = _MAX_VALUES_PER_BATCH
            batch_n_fields = n_fields
        batch.append(item)
        capacity -= n_values
    if batch:
        yield batch


def _concat_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    return np.ascontiguousarray(np.concatenate(matrices, axis=1))


def _read_shape(data: pa.Buffer) -> tuple[int, int]:
    return struct.unpack_from("2q", data)


def _used_byte_planes(used_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the byte planes that any row uses, and per-row masks over those planes."""
    row_masks = np.ascontiguousarray(used_bits)[:, :, None].view(np.uint8) > 0
    batch_mask = row_masks.any(axis=0)
    return batch_mask, row_masks[:, batch_mask]


def _byte_planes(matrix: np.ndarray) -> np.ndarray:
    return matrix[:, :, None].view(np.uint8).transpose(0, 2, 1)


def sort_order(*fields: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by non-negative fields, primary key first.

    NumPy's ``sort`` is much faster than its ``argsort``, so this is a radix sort in which each
    pass sorts one wide digit packed together with the record's index.
    """
    indices = np.arange(len(fields[0]))
    index_bits = len(indices).bit_length()
    digits, used_bits = [], 63
    for field in reversed(fields) if len(indices) else ():
        field = field - field.min()
        remaining_bits = int(field.max()).bit_length()
        while remaining_bits:
            if used_bits == 63:
                digits = [*digits, np.zeros_like(indices)]
                used_bits = index_bits
            width = min(remaining_bits, 63 - used_bits)
            digits[-1] |= (field & ((1 << width) - 1)) << used_bits
            field >>= width
            remaining_bits = remaining_bits - width
            used_bits = used_bits + width
    order = indices
    for digit in digits:
        pass_order = (digit if order is indices else digit[order]) | indices
        pass_order.sort()
        pass_order &= (1 << index_bits) - 1
        order = pass_order if order is indices else order[pass_order]
    return order


def to_table(rows: Iterable[Row]) -> pa.Table:
    """Serialize ``(target, tag, matrix)`` rows into an Arrow table for Spark."""
    targets, tags, payloads = [], [], []
    for batch in _batch_by_shape(rows, lambda row: row[2].shape):
        batch_targets, batch_tags, matrices = zip(*batch)
        targets += batch_targets
        tags += batch_tags
        payloads += _pack_batch(matrices)
    return pa.table([targets, tags, payloads], schema=_ARROW_SCHEMA)


def from_table(table: pa.Table | pa.RecordBatch) -> Iterator[Row]:
    """Deserialize the ``(target, tag, matrix)`` rows of a table written by ``to_table``."""
    batches = _batch_by_shape((data.as_buffer() for data in table["data"]), _read_shape)
    matrices = (matrix for batch in batches for matrix in _unpack_batch(batch))
    return zip(
        table["target"].to_numpy().tolist(), table["tag"].to_numpy().tolist(), matrices
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[[int, np.ndarray], Iterable[Row]]
) -> DataFrame:
    """Apply ``func`` to each row's target and matrix and flatten the results, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, _, matrix in from_table(batch):
                yield from to_table(func(target, matrix)).to_batches()

    return rows.mapInArrow(process_batches, SCHEMA)


def flat_map_groups(
    rows: DataFrame, func: Callable, schema: str | None = None
) -> DataFrame:
    """Group by target and apply ``func`` to the target and its tag-sorted ``(tag, matrix)`` pairs.

    ``func`` must return rows to pack, or an Arrow table if ``schema`` is given.
    """

    def process_group(key, table):
        tagged_matrices = sorted(
            (row[1:] for row in from_table(table)), key=lambda pair: pair[0]
        )
        result = func(key[0].as_py(), tagged_matrices)
        return result if schema else to_table(result)

    return rows.groupBy("target").applyInArrow(process_group, schema or SCHEMA)


def concat_received(received: TaggedMatrices) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's tag and the concatenated records. Clears ``received`` to free memory."""
    tags = np.repeat(
        [tag for tag, _ in received], [matrix.shape[1] for _, matrix in received]
    )
    records = np.hstack([matrix for _, matrix in received])
    received.clear()
    return tags, records


def partition_records(
    records: np.ndarray, targets: np.ndarray, count: int
) -> list[np.ndarray]:
    """Split records into ``count`` partitions by target, preserving their order within each."""
    order = np.argsort(targets.astype(np.min_scalar_type(count)), kind="stable")
    return split_records(
        records.take(order, axis=1), np.bincount(targets, minlength=count).cumsum()
    )


def split_records(records: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Split records into consecutive slices at the ascending end offsets ``ends``."""
    return [records[:, start:end] for start, end in pairwise([0, *ends.tolist()])]
