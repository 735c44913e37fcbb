"""Linear forecasts that minimise asymmetric overstock and stockout costs.

This is quantile regression with a weight and a quantile for each row (Koenker and Bassett, 1978),
solved by an interior-point method: Newton steps on a smoothed cost with decreasing smoothing.
Each pass over the data sums gradients and Hessians for all groups and several step sizes at once.
Rows are packed into blocks once and never shuffled, so a group may be of any size, and the driver
holds only one small matrix per group. The group column should have low cardinality, like brand.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, least, posexplode

from demandloom.kernels import smoothed_cost
from demandloom.literals import create_local_df
from demandloom.session import cached

log = logging.getLogger(__name__)

# About a kilobyte is broadcast for each group.
MAX_GROUPS = 50_000

# The line search step sizes and the smoothing multipliers evaluated in each pass.
_STEP_SIZES = np.array([1.0, 0.4, 0.12, 0.03, 0.005, 0.0])
_SHRINK_FACTORS = np.array([1.0, 0.15])
# A point is centred once the squared Newton decrement is within this fraction of rows * smoothing.
_CENTRING_TOLERANCE = 0.02
# A cost per row up to this threshold is treated as zero.
_NEGLIGIBLE_THRESHOLD = 0.01
_RIDGE = 1e-15
_RANK_TOLERANCE = 1e-13
_MAX_PASSES = 500


def fit_cost_regression(
    rows: DataFrame, group: str, features: Sequence[str], tolerance: float = 5e-4
) -> DataFrame:
    """Fit one model per ``group``, returning ``train_rows``, ``intercept`` and ``coef_<feature>``.

    ``group`` names a string column. ``rows`` must have ``sales``, ``over_cost``, ``short_cost``
    and the features, all non-null. The fitted cost is within a relative ``tolerance`` of the
    minimum, approximately: the optimality gap of a centred point is at most its row count times
    its smoothing. Features may be constant or collinear within a group, and may outnumber its rows.
    """
    numeric_cols = [*features, "sales", "over_cost", "short_cost"]
    matrix = rows.select(
        col(group).alias("group"), *(col(name).cast("double") for name in numeric_cols)
    )
    blocks = matrix.sortWithinPartitions("group").mapInArrow(
        smoothed_cost.to_blocks, "group string, lines int, numbers binary"
    )
    with cached(blocks) as cached_df:
        solvers = _init_least_squares_solvers(
            cached_df, _compute_group_means(matrix, [*features, "sales"]), tolerance
        )
        for num_passes in range(_MAX_PASSES):
            active = {
                name: solver for name, solver in solvers.items() if not solver.is_done
            }
            if not active:
                log.info("Fitted %d groups in %d passes.", len(solvers), num_passes)
                break
            trials = {name: solver.probes() for name, solver in active.items()}
            for name, sums in _aggregate_blocks(
                cached_df, smoothed_cost.measure, trials
            ).items():
                active[name].advance(sums)
        else:
            raise ArithmeticError(f"The fit of {sorted(active)} has not converged.")
    coef_cols = ["intercept", *(f"coef_{name}" for name in features)]
    schema = f"{group} string, train_rows bigint, " + ", ".join(
        f"{c} double" for c in coef_cols
    )
    fitted = [
        (name, solver.rows, *solver.coefficients()) for name, solver in solvers.items()
    ]
    return create_local_df(rows.sparkSession, fitted, schema)


def linear_forecast(features: Sequence[str]) -> Column:
    """Return the forecast for a row that has been joined with its group's coefficients."""
    return sum((col(name) * col(f"coef_{name}") for name in features), col("intercept"))


class InteriorPointSolver:
    """Solver for one group that follows the central path from its least-squares fit.

    Points are in a whitened basis, where the features are uncorrelated and have unit variance.
    """

    def __init__(
        self, rows: int, means: np.ndarray, covariance: np.ndarray, tolerance: float
    ):
        self.rows = rows
        self.is_done = False
        self._tolerance = tolerance
        whitening = _whitening_matrix(covariance[:-1, :-1])
        self._basis = np.block(
            [
                [np.ones(1), -means[:-1] @ whitening],
                [np.zeros((len(whitening), 1)), whitening],
            ]
        )
        self._point = np.append(means[-1], covariance[-1, :-1] @ whitening)
        self._direction = np.zeros_like(self._point)
        self._smoothing = None
        self._reach = 1 + 10 * np.sqrt(covariance[-1, -1])

    def coefficients(self) -> list[float]:
        """Return the intercept and the coefficients at the current point."""
        return (self._basis @ self._point).tolist()

    def probes(self) -> tuple:
        """Return ``smoothed_cost.measure`` arguments for all step sizes and both smoothings."""
        points = self._point + np.outer(_STEP_SIZES, self._direction)
        return (
            self._basis,
            points,
            _SHRINK_FACTORS * (self._smoothing or 1.0),
            self._reach,
        )

    def advance(self, sums: np.ndarray) -> None:
        """Move to the best trial point from ``probes`` and choose the next search direction."""
        stats, next_grads = np.hsplit(
            sums.reshape(len(_STEP_SIZES), -1), [-len(self._point)]
        )
        best = np.nanargmin(stats[:, 1])
        self._point = self._point + _STEP_SIZES[best] * self._direction
        cost_per_row = stats[best, 0] / self.rows
        direction, decrement_sq = self._newton(
            stats[best, 2 : 2 + len(self._point)], stats[best]
        )
        if cost_per_row <= _NEGLIGIBLE_THRESHOLD:
            self.is_done = True
        elif self._smoothing is None:
            self._smoothing = cost_per_row
        elif decrement_sq <= _CENTRING_TOLERANCE * self.rows * self._smoothing:
            self.is_done = (
                self._smoothing
                <= self._tolerance * cost_per_row + _NEGLIGIBLE_THRESHOLD
            )
            self._smoothing *= _SHRINK_FACTORS[-1]
            # Using the new gradient with the old Hessian follows the central path's tangent.
            self._direction, _ = self._newton(next_grads[best], stats[best])
        elif _STEP_SIZES[best] or not self._direction.any():
            self._direction = direction
        else:
            scale = (
                _STEP_SIZES[-2]
                * np.linalg.norm(self._direction)
                / np.linalg.norm(direction)
            )
            self._direction = direction * min(scale, 1.0)

    def _newton(
        self, gradient: np.ndarray, stats: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the Newton step and squared decrement (twice the predicted cost reduction)."""
        size = len(self._point)
        hessian = _triangle_to_symmetric(stats[2 + size :], size)
        step = -np.linalg.solve(
            hessian + _RIDGE * hessian.trace() * np.eye(size), gradient
        )
        return step, -gradient @ step


def _compute_group_means(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute group means, clamped to [min, max] so rounding gives constants no variance."""
    means = [least(greatest(avg(name), F.min(name)), F.max(name)) for name in columns]
    groups = rows.groupBy("group").agg(array(*means)).limit(MAX_GROUPS + 1).collect()
    if len(groups) > MAX_GROUPS:
        raise ValueError(
            f"One call fits at most {MAX_GROUPS} groups; pass them in several parts."
        )
    return {name: np.array(group_means) for name, group_means in groups}


def _init_least_squares_solvers(
    blocks: DataFrame, group_means: dict[str, np.ndarray], tolerance: float
) -> dict[str, InteriorPointSolver]:
    group_args = {name: (means,) for name, means in group_means.items()}
    solvers = {}
    for name, sums in _aggregate_blocks(
        blocks, smoothed_cost.cross_products, group_args
    ).items():
        covariance = sums[1:].reshape(len(group_means[name]), -1) / sums[0]
        solvers[name] = InteriorPointSolver(
            int(sums[0]), group_means[name], covariance, tolerance
        )
    return solvers


def _aggregate_blocks(
    blocks: DataFrame, func: Callable, group_args: dict
) -> dict[str, np.ndarray]:
    """Apply ``func`` to the blocks in one pass and sum the results element-wise per group."""
    broadcast_args = blocks.sparkSession.sparkContext.broadcast(group_args)
    partials_df = blocks.mapInArrow(
        partial(smoothed_cost.partial_sums, func, broadcast_args),
        "group string, sums array<double>",
    )
    exploded_df = partials_df.select("group", posexplode("sums").alias("cell", "share"))
    try:
        totals = (
            exploded_df.groupBy("group", "cell")
            .agg(F.sum("share").alias("total"))
            .toArrow()
        )
    finally:
        broadcast_args.destroy()
    groups = totals.sort_by("cell").group_by("group", use_threads=False)
    aggregated = groups.aggregate([("total", "list")])
    sums = (group_totals.values.to_numpy() for group_totals in aggregated["total_list"])
    return dict(zip(aggregated["group"].to_pylist(), sums))


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the whitening transform, dropping directions with zero variance."""
    std_devs = np.sqrt(covariance.diagonal())
    scale = np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * len(eigenvalues)
    return (
        scale[:, None] * eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    )


def _triangle_to_symmetric(triangle: Sequence[float], size: int) -> np.ndarray:
    matrix, (rows, columns) = np.zeros((size, size)), np.triu_indices(size)
    matrix[rows, columns] = matrix[columns, rows] = triangle
    return matrix
