"""Executor-side kernels for an asymmetric absolute cost, smoothed for Newton's method.

A block is a matrix of records from one group. It has one column per record, and one row for each
feature, the target and the two unit costs.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Intermediate arrays for this many records at all evaluation points fit in a CPU core's cache.
_BLOCK_ROWS = 2048


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches of ``group`` and numeric columns into blocks of ``lines`` matrix rows each."""
    schema = pa.schema(
        {"group": pa.string(), "lines": pa.int32(), "numbers": pa.binary()}
    )
    for batch in batches:
        groups = batch["group"].dictionary_encode("encode")
        codes, group_names = groups.indices.to_numpy(), groups.dictionary.to_pylist()
        matrix = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
        )
        starts = np.union1d(
            np.flatnonzero(np.diff(codes)) + 1, range(0, len(codes), _BLOCK_ROWS)
        )
        blocks = [block.tobytes() for block in np.hsplit(matrix, starts[1:])]
        columns = [
            [group_names[code] for code in codes[starts]],
            [len(matrix)] * len(blocks),
            blocks,
        ]
        yield pa.record_batch(columns, schema=schema)


def partial_sums(
    step: Callable, arguments: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``step`` by group over a partition's blocks, skipping groups not in ``arguments``."""
    sums = defaultdict(float)
    for batch in batches:
        for group, n_matrix_rows, block_bytes in zip(
            batch["group"].to_pylist(), *batch.columns[1:]
        ):
            if group in arguments.value:
                block = np.frombuffer(block_bytes.as_buffer()).reshape(
                    n_matrix_rows.as_py(), -1
                )
                sums[group] += step(block, *arguments.value[group])
    if sums:
        yield pa.record_batch(
            [pa.array(sums, pa.string()), list(sums.values())], ["group", "sums"]
        )


def cross_products(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the record count, then the feature and target cross products around ``centre``."""
    centred = block[:-2] - centre[:, None]
    return np.append(block.shape[1], centred @ centred.T)


def measure(
    block: np.ndarray,
    basis: np.ndarray,
    points: np.ndarray,
    smoothings: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Evaluate the cost and its smoothed derivatives at each of ``points``.

    Per point, the flattened result holds the exact cost, the smoothed cost, its gradient, the upper
    triangle of its Hessian, and the gradient under the second, sharper of the two ``smoothings``.
    ``basis`` maps a point to an intercept and coefficients.

    The smoothing is the log barrier of the linear program with its slack variables minimized out,
    so no per-record state is needed. The barrier alone would push a residual with zero unit cost
    towards infinity, so a penalty that shrinks with the smoothing keeps it near ``reach``.
    """
    features = basis[0][:, None] + basis[1:].T @ block[:-3]
    target, overage_cost, shortage_cost = block[-3:]
    residual = target - points @ features
    mean_cost = (shortage_cost + overage_cost) / 2
    asymmetry = (shortage_cost - overage_cost) / 2

    def compute_smoothed_terms(smoothing: float) -> tuple[np.ndarray, ...]:
        weight = mean_cost + smoothing / reach
        weighted_residual = weight * residual
        smooth_abs = np.sqrt(weighted_residual * weighted_residual + smoothing**2)
        bound = smooth_abs + smoothing
        scaled_weight = weight / bound
        return (
            -((scaled_weight * weighted_residual + asymmetry) @ features.T),
            bound,
            scaled_weight,
            weight,
            smooth_abs,
        )

    smoothing, sharper_smoothing = smoothings
    gradient, bound, scaled_weight, weight, smooth_abs = compute_smoothed_terms(
        smoothing
    )
    barrier = smoothing * np.log(bound * (1 / smoothing)).sum(axis=1)
    feature_products = np.vstack(
        [feature * features[i:] for i, feature in enumerate(features)]
    )
    return np.column_stack(
        [
            np.abs(residual) @ mean_cost + residual @ asymmetry,
            bound.sum(axis=1) - barrier + residual @ asymmetry,
            gradient,
            (scaled_weight * (weight * smoothing) / smooth_abs) @ feature_products.T,
            compute_smoothed_terms(sharper_smoothing)[0],
        ]
    ).ravel()
