"""Compressed sparse row (CSR) matrices of positive counts, with sparse matrix multiplication."""

from typing import NamedTuple

import numpy as np

from demandloom.llm.batches import lengths_to_offsets, ranges, find_run_offsets

_ROWS_PER_BLOCK = 1 << 14


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row ``i`` holds entries ``pointers[i]:pointers[i + 1]``, sorted by column."""

    pointers: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.pointers) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.pointers))


def incidence_matrix(offsets: np.ndarray) -> CsrMatrix:
    """Build a matrix whose row ``i`` has ones in columns ``offsets[i]:offsets[i + 1]``."""
    width = int(offsets[-1])
    return CsrMatrix(offsets, np.arange(width), np.ones(width, np.int32), width)


def transpose(matrix: CsrMatrix) -> CsrMatrix:
    """Return the transpose of the matrix."""
    order = np.argsort(matrix.columns, kind="stable")
    pointers = lengths_to_offsets(np.bincount(matrix.columns, minlength=matrix.width))
    return CsrMatrix(
        pointers, matrix.rows()[order], matrix.values[order], matrix.height
    )


def matmul(left: CsrMatrix, right: CsrMatrix) -> CsrMatrix:
    """Multiply two sparse matrices using Gustavson's algorithm (1978).

    Each output row is a weighted sum of rows of ``right``, computed in a dense accumulator spanning
    its first to last column. Rows are processed in bounded blocks with concatenated accumulators.
    """
    block_starts = range(0, max(left.height, 1), _ROWS_PER_BLOCK)
    blocks = [_multiply_block(left, right, start_row) for start_row in block_starts]
    rows, columns, values = map(np.concatenate, zip(*blocks))
    return CsrMatrix(
        lengths_to_offsets(np.bincount(rows, minlength=left.height)),
        columns,
        values,
        right.width,
    )


def _multiply_block(
    left: CsrMatrix, right: CsrMatrix, start_row: int
) -> tuple[np.ndarray, ...]:
    pointers = left.pointers[start_row : start_row + _ROWS_PER_BLOCK + 1]
    left_entries = slice(pointers[0], pointers[-1])
    right_rows = left.columns[left_entries]
    starts = right.pointers[right_rows]
    lengths = right.pointers[right_rows + 1] - starts
    right_entries = ranges(starts, lengths)
    rows = np.repeat(
        np.repeat(start_row + np.arange(len(pointers) - 1), np.diff(pointers)), lengths
    )
    columns = right.columns[right_entries]
    products = (
        np.repeat(left.values[left_entries], lengths) * right.values[right_entries]
    )

    row_offsets = find_run_offsets(rows)
    min_columns = np.minimum.reduceat(columns, row_offsets[:-1])
    accumulator_widths = (
        np.maximum.reduceat(columns, row_offsets[:-1]) - min_columns + 1
    )
    shifts = lengths_to_offsets(accumulator_widths)[:-1] - min_columns
    accumulators = np.bincount(
        columns + np.repeat(shifts, np.diff(row_offsets)), products
    )
    nonzero_indices = np.flatnonzero(accumulators)
    accumulator_ids = np.repeat(np.arange(len(accumulator_widths)), accumulator_widths)[
        nonzero_indices
    ]
    return (
        rows[row_offsets[accumulator_ids]],
        nonzero_indices - shifts[accumulator_ids],
        accumulators[nonzero_indices].astype(np.int32),
    )
