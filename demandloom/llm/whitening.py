"""Whiten embeddings using shifted CholeskyQR (Fukaya et al., 2020).

Forming the covariance matrix explicitly costs its eigenvectors half their significant digits, so
this module computes a QR factorisation of the centred rows X instead. Each pass aggregates the Gram
matrix of the partially orthogonalised rows, then applies its Cholesky factor with a triangular
solve to orthogonalise them further. A diagonal shift prevents Cholesky breakdown. The product of
all factors is R, which has the same singular values and right singular vectors as X.

Q is never materialised: each pass reapplies the earlier factors. Only d-by-d matrices, where d is
the embedding dimension, are sent between tasks and the driver, regardless of the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from demandloom.llm.batches import lengths_to_offsets

_MACHINE_EPSILON = np.finfo(float).eps
_MAX_SHIFTED_PASSES = 4
# Once the Gram matrix is this close to the identity, one final unshifted factor is enough.
_ORTHONORMALITY_TOLERANCE = 0.5
# Components with a standard deviation below this fraction of the largest are rounding noise.
_NOISE_LEVEL = 1e-11
# Limit on entry magnitude so that sums of squares do not overflow.
_MAX_ABS_ENTRY = 1e140


@dataclass(frozen=True)
class Centroid:
    """Vector count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: Sequence[int | float]

    def subtraction(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that centres rows on the mean.

        It subtracts the rounded mean and then the residual, so a large mean loses no precision.
        """
        exact_means = [Fraction(total) / self.count for total in self.sums]
        rounded_means = np.array(exact_means, float)
        residuals = np.array(
            [
                exact - Fraction(rounded)
                for exact, rounded in zip(exact_means, rounded_means)
            ],
            float,
        )
        return lambda rows: rows - rounded_means - residuals


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted PCA whitening model.

    ``components`` holds one unit vector per row, sorted by descending variance. ``passes`` is the
    number of Gram matrix passes used to fit the model.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def projection(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a matrix of row vectors to whitened coordinates."""
        centred = self.centre.subtraction()
        weights = self.components.T / np.sqrt(self.variances)
        return lambda rows: centred(rows) @ weights


def fit(
    vectors: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` principal components (all by default).

    ``vectors`` is scanned once per pass, so materialise it first. The model uses the population
    covariance, and duplicate rows count once per occurrence. A vector is skipped if it is null or
    empty, has an entry that is null, non-finite or above 1e140 in magnitude, or does not have the
    most common length (ties go to the longest). Other columns are ignored.

    Zero-variance directions are dropped, so empty input or identical vectors yield no components.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. Signs are
    normalised so that each component's largest-magnitude entry is positive.
    """
    centroid = _compute_centroid(vectors, column)
    dimension = len(centroid.sums)
    if not dimension:
        return WhiteningModel(centroid, np.empty((0, 0)), np.empty(0), 0.0, 0)
    valid_df = _filter_valid_vectors(vectors, column, dimension)

    def run_gram_pass(factors: Sequence[np.ndarray]) -> np.ndarray:
        return _compute_gram(
            valid_df,
            partial(_orthogonalise, centroid.subtraction(), factors),
            dimension,
        )

    factors, gram = [], run_gram_pass([])
    while gram.any() and len(factors) < _MAX_SHIFTED_PASSES:
        factors.append(shifted_cholesky(gram, centroid.count))
        gram = run_gram_pass(factors)
        if np.linalg.norm(gram - np.eye(dimension)) < _ORTHONORMALITY_TOLERANCE:
            break
    r_factor = reduce(np.matmul, reversed(factors), _unshifted_factor(gram))

    _, singular_values, right_vectors = np.linalg.svd(r_factor)
    top_components = right_vectors[singular_values > _NOISE_LEVEL * singular_values[0]][
        :components
    ]
    signs = np.sign(
        np.take_along_axis(
            top_components, np.abs(top_components).argmax(1, keepdims=True), 1
        )
    )
    variances = singular_values**2 / centroid.count
    passes = len(factors) + 1
    return WhiteningModel(
        centroid,
        top_components * signs,
        variances[: len(top_components)],
        variances.sum(),
        passes,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto the components, scaled to unit variance.

    The value is null for vectors that ``fit`` would skip. All rows are kept, including duplicates.
    An existing ``whitened`` column is overwritten, and empty input returns an empty DataFrame.
    """
    project = model.projection()
    dimension = len(model.centre.sums)
    n_components = len(model.components)

    def whiten_batch(batch: pa.Array) -> pa.Array:
        values = project(_to_matrix(batch, dimension)).ravel()
        offsets = lengths_to_offsets(
            batch.is_valid().to_numpy(zero_copy_only=False) * n_components
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=batch.is_null()
        )

    whiten_udf = arrow_udf(whiten_batch, "array<double>").asNondeterministic()
    valid_vector = when(_is_valid_vector(column, dimension), col(column))
    return vectors.withColumn("whitened", whiten_udf(valid_vector))


def identity_error(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    ``vectors`` must be the data that ``model`` was fitted on.
    """
    n_components = len(model.components)
    if not n_components:
        return 0.0
    gram = _compute_gram(
        _filter_valid_vectors(vectors, column, len(model.centre.sums)),
        model.projection(),
        n_components,
    )
    return float(np.abs(gram / model.centre.count - np.eye(n_components)).max())


def quantize(column: str, steps: int, origin: int) -> Column:
    """Quantize each entry to ``floor(steps * entry) + origin``, or null if out of range for a long."""

    def quantize_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * steps
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + origin)

    return F.transform(column, quantize_entry)


def squared_distance(column: str, centroid: Centroid) -> Column:
    """Return an integer vector's squared distance from the mean, multiplied by the squared count.

    The result is exact, or null if it overflows a long.
    """
    n = lit(centroid.count).cast("long")
    sums = lit(list(centroid.sums)).cast("array<long>")
    diffs = zip_with(
        column, sums, lambda x, total: try_subtract(try_multiply(x, n), total)
    )
    zero = lit(0).cast("long")
    return aggregate(
        diffs, zero, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )


def shifted_cholesky(gram: np.ndarray, rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram`` after a diagonal shift above its rounding error."""
    dimension = len(gram)
    shift = (
        11
        * (math.sqrt(rows) + dimension + 1)
        * dimension
        * _MACHINE_EPSILON
        * np.linalg.norm(gram, 2)
    )
    return np.linalg.cholesky(gram + shift * np.eye(dimension), upper=True)


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper = rows`` for Q by recursive block substitution, using matrix products."""
    solution = np.array(rows, float, order="F")

    def solve_block(start: int, end: int) -> None:
        if end - start == 1:
            solution[:, start] /= upper[start, start]
            return
        middle = (start + end) // 2
        solve_block(start, middle)
        solution[:, middle:end] -= (
            solution[:, start:middle] @ upper[start:middle, middle:end]
        )
        solve_block(middle, end)

    solve_block(0, len(upper))
    return solution


def _unshifted_factor(gram: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor, or an equivalent triangular factor if ``gram`` is singular."""
    try:
        return np.linalg.cholesky(gram, upper=True)
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return np.linalg.qr(
            (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))).T, mode="r"
        )


def _orthogonalise(centred: Callable, factors: Sequence[np.ndarray], rows: np.ndarray):
    return reduce(solve_triangular, factors, centred(rows))


def _compute_gram(rows: DataFrame, transform: Callable, dimension: int) -> np.ndarray:
    """Compute the Gram matrix of the transformed rows by summing per-partition results by cell."""
    partials_df = rows.mapInArrow(
        partial(_partial_gram, transform), "cell long, value double"
    )
    cells = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    upper = np.zeros((dimension, dimension))
    upper[np.triu_indices(dimension)] = cells["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _partial_gram(
    transform: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (batch["vector"] for batch in batches if len(batch))
    blocks = (transform(_to_matrix(column, len(column[0]))) for column in columns)
    gram = sum(block.T @ block for block in blocks)
    if np.ndim(gram):
        values = gram[np.triu_indices(len(gram))]
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _compute_centroid(vectors: DataFrame, column: str) -> Centroid:
    """Compute the count and per-dimension sums of the finite vectors with the most common length."""
    entries_df = vectors.filter(_is_finite(column)).select(
        size(column).alias("dimension"), posexplode(column).alias("place", "entry")
    )
    sums_df = entries_df.groupBy("dimension", "place").agg(
        F.count("*").alias("count"), F.sum("entry").alias("total")
    )
    ordered_sums = sort_array(collect_list(struct("place", "total")))["total"]
    centroids_df = sums_df.groupBy("count", "dimension").agg(ordered_sums.alias("sums"))
    most_common = centroids_df.orderBy(desc("count"), desc("dimension")).first()
    return (
        Centroid(most_common["count"], most_common["sums"])
        if most_common
        else Centroid(0, [])
    )


def _filter_valid_vectors(vectors: DataFrame, column: str, dimension: int) -> DataFrame:
    return vectors.filter(_is_valid_vector(column, dimension)).select(
        col(column).alias("vector")
    )


def _is_valid_vector(column: str, dimension: int) -> Column:
    return (size(column) == dimension) & _is_finite(column)


def _is_finite(column: str) -> Column:
    # Spark orders NaN above every number, and array_contains returns null when there is no match
    # and the array has a null entry, so this also rejects NaNs and nulls.
    max_abs = greatest(array_max(column), -array_min(column).cast("double"))
    return (max_abs <= _MAX_ABS_ENTRY) & ~array_contains(column, math.inf)
