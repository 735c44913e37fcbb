"""Optimal partitioning of series into segments of constant mean, by dynamic programming."""

import numpy as np
import pandas as pd

# Total costs within this relative tolerance of the minimum count as tied.
_TIE_TOLERANCE = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 22


def cheapest_starts(
    values: pd.Series, penalty: pd.Series, shortest: pd.Series
) -> pd.Series:
    """Return each series' zero-based segment starts that minimize penalized squared error.

    Every segment has at least ``shortest`` values, unless the series itself is shorter. Ties are
    broken by the fewest change points, then by the earliest first differing change point.
    """
    starts = [[0]] * len(values)
    sizes = values.map(len).to_numpy()
    for (size, min_length), group_indices in values.groupby(
        [sizes, shortest.to_numpy()]
    ).indices.items():
        if size < 2 * min_length:
            continue
        n_chunks = min(
            len(group_indices) * size * size // (min_length * _MAX_CELLS_PER_BATCH) + 1,
            len(group_indices),
        )
        for chunk in np.array_split(group_indices, n_chunks):
            matrix = np.stack(values.iloc[chunk])
            for row_idx, series, min_costs in zip(
                chunk, matrix, _min_segmentation_costs(matrix, min_length)
            ):
                starts[row_idx] = _backtrack_change_points(
                    series, min_costs, penalty.iat[row_idx], min_length
                )
    return pd.Series(starts)


def _prefix_costs(values: np.ndarray) -> np.ndarray:
    """Return each prefix's sum of squared deviations, via prefix sums offset by the first value."""
    shifted = values - values[..., :1]
    counts = np.arange(1, values.shape[-1] + 1)
    return np.maximum((shifted**2).cumsum(-1) - shifted.cumsum(-1) ** 2 / counts, 0.0)


def _min_segmentation_costs(matrix: np.ndarray, shortest: int) -> np.ndarray:
    """Build the DP table: ``[series, k, i]`` is the minimum cost of k segments from index ``i``."""
    n_series, size = matrix.shape
    min_costs = np.full((n_series, size // shortest + 1, size + 1), np.inf)
    min_costs[:, 0, size] = 0.0
    for start in reversed(range(size - shortest + 1)):
        max_segments = (size - start) // shortest
        head_costs = _prefix_costs(matrix[:, start:])[:, None, shortest - 1 :]
        min_costs[:, 1 : max_segments + 1, start] = (
            head_costs + min_costs[:, :max_segments, start + shortest :]
        ).min(axis=2)
    return min_costs


def _backtrack_change_points(
    values: np.ndarray, min_costs: np.ndarray, penalty: float, shortest: int
) -> list[int]:
    """Recover segment starts, breaking ties by fewest segments, then earliest change points."""
    total_costs = min_costs[:, 0] + penalty * (np.arange(len(min_costs)) - 1)
    cost_limit = total_costs.min() * (1 + _TIE_TOLERANCE)
    n_segments = int(np.argmax(total_costs <= cost_limit))
    starts = [0]
    slack = cost_limit - total_costs[n_segments]
    for remaining in range(n_segments - 1, 0, -1):
        earliest_start = starts[-1] + shortest
        costs = (
            _prefix_costs(values[starts[-1] :])[shortest - 1 :]
            + min_costs[remaining, earliest_start:]
        )
        excess_costs = costs - costs.min()
        offset = int(np.argmax(excess_costs <= slack))
        starts.append(earliest_start + offset)
        slack -= excess_costs[offset]
    return starts
