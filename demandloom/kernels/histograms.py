"""Executor-side gradient boosting kernels: feature binning and per-node residual histograms.

A block is a tuple of its id, its bin matrix (one row per feature) and its residuals. A tree is a
list of levels, each holding its splits as ``(node, feature, bin)``. Rows up to and including that
bin go to child ``2 * node`` and the rest to ``2 * node + 1``. A node without a split sends all of
its rows to the left child.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Bin and node indices must each fit in one byte.
MAX_BINS = 256
MAX_TREE_LEVELS = 7

_BLOCK_ROWS = 65_536
# A histogram over this many node combinations fits in a CPU core's cache.
_MAX_JOINT_CELLS = 96
# More GC-tracked objects than this means the worker has loaded libraries since the last freeze.
_MAX_TRACKED_OBJECTS = 10_000


def to_bins(edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Bin batches of ``key``, ``residual`` and ``inputs``, encoding each feature as one byte."""
    for batch in batches:
        features = batch["inputs"].flatten().to_numpy().reshape(-1, len(edges))
        bins = np.empty(features.shape, np.uint8)
        for feature_idx, feature_edges in enumerate(edges):
            bins[:, feature_idx] = feature_edges.searchsorted(features[:, feature_idx])
        packed_bins = pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        )
        columns = [batch["key"], batch["residual"], packed_bins.cast(pa.binary())]
        yield pa.record_batch(columns, ["key", "residual", "bins"])


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup binned rows into blocks whose boundaries are independent of the batch size."""

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        bins = np.frombuffer(b"".join(table["bins"].to_numpy()), np.uint8).reshape(
            len(table), -1
        )
        fields = [
            table["key"][0].as_py(),
            bins.T.tobytes(),
            table["residual"].to_numpy().tobytes(),
        ]
        return pa.record_batch(
            [[field] for field in fields], ["number", "bins", "residuals"]
        )

    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while len(table) >= _BLOCK_ROWS:
            yield serialize_block(table.slice(0, _BLOCK_ROWS))
            table = table.slice(_BLOCK_ROWS)
        pending_batches = table.to_batches() if len(table) else []
    if pending_batches:
        yield serialize_block(pa.Table.from_batches(pending_batches))


def as_arrays(row: tuple) -> tuple:
    """Deserialize a row produced by ``to_blocks`` into a block."""
    block_id, bins, residuals = row
    residuals = np.frombuffer(residuals)
    return (
        block_id % 2**64,
        np.frombuffer(bins, np.uint8).reshape(-1, len(residuals)),
        residuals,
    )


def bundle_features(
    cardinalities: Sequence[int], max_cardinality: int = MAX_BINS
) -> list[dict[int, int]]:
    """Bundle columns to share one histogram, up to ``max_cardinality`` joint values per bundle."""
    bundles = []
    for index in sorted(
        range(len(cardinalities)), key=lambda index: -cardinalities[index]
    ):
        candidates = (
            b
            for b in bundles
            if math.prod(b.values()) * cardinalities[index] <= max_cardinality
        )
        if (bundle := next(candidates, None)) is None:
            bundles.append(bundle := {})
        bundle[index] = cardinalities[index]
    return bundles


def in_settled_worker(
    work: Callable[[Iterator], Iterator], blocks: Iterator
) -> Iterator:
    """Run ``work(blocks)`` with already loaded objects frozen so the garbage collector skips them.

    Workers collect garbage after every task. Scanning the pandas and Arrow objects each time takes
    about as long as computing a partition's histograms.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
    return work(blocks)


def corrected(finished: Sequence[tuple], block: tuple) -> tuple:
    """Apply the ``finished`` trees, each ``(levels, leaf_values)``, to the block's residuals."""
    block_id, bins, residuals = block
    return block_id, bins, _update_residuals(finished, residuals, bins, {})


def partial_sums(
    finished: Sequence[tuple],
    growing: Sequence[tuple],
    bundles: Sequence[dict[int, int]],
    row_fraction: float,
    blocks: Iterable[tuple],
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms, indexed by ``growing`` tree leaf, bundle and joint bin.

    Each growing tree is ``(seed, levels)``. A bundle maps the features that share a byte to their
    bin counts. Each cell stores the residual sum in its real part and the row count in its
    imaginary part, so one scatter-add accumulates both. Trees also share a scatter-add, indexed by
    the combination of nodes that a row falls into.
    """
    leaf_counts = [2 ** len(levels) for _, levels in growing]
    tree_groups = bundle_features(
        [count + (row_fraction < 1) for count in leaf_counts], _MAX_JOINT_CELLS
    )
    group_histograms = [
        np.zeros((len(bundles), *group.values(), MAX_BINS), complex)
        for group in tree_groups
    ]
    for block_id, bins, residuals in blocks:
        split_cache = {}
        row_stats = _update_residuals(finished, residuals, bins, split_cache) + 1j
        node_ids = [
            _assign_sampled_nodes(*tree, row_fraction, block_id, bins, split_cache)
            for tree in growing
        ]
        bundled_columns = [_joint_bins(bundle, bins) for bundle in bundles]
        for histograms, group in zip(group_histograms, tree_groups):
            cell_indices = _joint_bins(group, node_ids).astype("<i8")
            cell_indices <<= 8
            low_bytes = cell_indices.view(np.uint8)[::8]
            for histogram, column in zip(histograms, bundled_columns):
                low_bytes[:] = column
                np.add.at(histogram.ravel(), cell_indices, row_stats)
    by_tree = {}
    for joint, group in zip(group_histograms, tree_groups):
        for tree in group:
            by_node = joint.reshape(len(bundles), group[tree], -1, MAX_BINS)
            by_tree[tree], joint = by_node[:, : leaf_counts[tree]].sum(
                axis=2
            ), by_node.sum(axis=1)
    tree_histograms = [by_tree[tree].swapaxes(0, 1) for tree in range(len(growing))]
    yield np.concatenate(tree_histograms, dtype=np.complex64)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two histograms in double precision so that large row counts stay exact."""
    return np.add(left, right, dtype=complex)


def _update_residuals(
    finished: Sequence[tuple],
    residuals: np.ndarray,
    bins: np.ndarray,
    split_cache: dict,
) -> np.ndarray:
    residuals, buffer = residuals.copy(), np.empty_like(residuals)
    for levels, leaf_values in finished:
        # Every leaf has a value, so no index wraps; "wrap" only avoids bounds checks and a copy.
        residuals -= leaf_values.take(
            _places(levels, bins, split_cache), out=buffer, mode="wrap"
        )
    return residuals


def _assign_sampled_nodes(
    seed: tuple,
    levels: Sequence,
    row_fraction: float,
    block_id: int,
    bins: np.ndarray,
    split_cache: dict,
) -> np.ndarray:
    """Return each row's leaf index, assigning unsampled rows to an extra node after the last."""
    node_ids = _places(levels, bins, split_cache)
    if row_fraction == 1:
        return node_ids
    random_bits = np.random.PCG64([*seed, block_id]).random_raw(len(node_ids) // 2 + 1)
    is_unsampled = random_bits.view(np.uint32)[: len(node_ids)] >= int(
        row_fraction * 2**32
    )
    return np.maximum(node_ids, is_unsampled.view(np.uint8) * 2 ** len(levels))


def _places(
    levels: Sequence[Sequence[tuple]], bins: np.ndarray, split_cache: dict
) -> np.ndarray:
    """Return each row's leaf index after traversing ``levels``, tracking node rows as bitmasks.

    ``split_cache`` memoizes which of the block's rows lie above each split threshold, because
    consecutive trees often repeat splits.
    """
    node_ids = np.zeros(bins.shape[1], np.uint8)
    empty_mask = np.zeros(math.ceil(len(node_ids) / 8), np.uint8)
    node_masks = [~empty_mask]
    for splits in levels:
        node_masks = [child for parent in node_masks for child in (parent, empty_mask)]
        goes_right = empty_mask.copy()
        for node, feature_idx, threshold in splits:
            if (above_threshold := split_cache.get((feature_idx, threshold))) is None:
                above_threshold = np.packbits(
                    bins[feature_idx] > threshold, bitorder="little"
                )
                split_cache[feature_idx, threshold] = above_threshold
            node_masks[2 * node + 1] = right_mask = (
                node_masks[2 * node] & above_threshold
            )
            node_masks[2 * node] ^= right_mask
            goes_right |= right_mask
        node_ids += node_ids
        node_ids += np.unpackbits(goes_right, count=len(node_ids), bitorder="little")
    return node_ids


def _joint_bins(bundle: dict[int, int], bins: Sequence[np.ndarray]) -> np.ndarray:
    (first_index, _), *remaining = bundle.items()
    joint = bins[first_index]
    for index, cardinality in remaining:
        joint = joint * cardinality + bins[index]
    return joint
