"""Small matrix computations on cross products aggregated by Spark."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

_RANK_TOLERANCE = 1e-10


def solve_growth_and_uplift(months: pd.DataFrame) -> pd.DataFrame:
    """Solve for one brand's year and promotion coefficients; null unless both are identifiable.

    Each month's ``sums`` is its row of the normal equations: twelve month columns, then year,
    promotion and log sales. ``products`` is its contribution to the year and promotion rows.
    """
    equations = np.zeros((12, 15))
    equations[months["month"].to_numpy() - 1] = np.stack(months["sums"])
    products = np.stack(months["products"]).sum(axis=0).reshape(2, 3)
    month_block = equations[:, :12]
    cross_block = equations[:, 12:]
    month_effects = (
        np.linalg.pinv(month_block, _RANK_TOLERANCE, hermitian=True) @ cross_block
    )
    reduced_system = products - cross_block[:, :2].T @ month_effects

    growth = uplift = None
    scale = np.sqrt(products.diagonal())
    if (
        scale.all()
        and np.linalg.eigvalsh(reduced_system[:, :2] / np.outer(scale, scale))[0]
        > _RANK_TOLERANCE
    ):
        growth, uplift = np.linalg.solve(reduced_system[:, :2], reduced_system[:, 2])
    counts = months.groupby("brand", as_index=False, dropna=False)[
        ["row_count", "regions"]
    ].sum()
    return counts.assign(growth=growth, uplift=uplift)


def pairwise_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce a partition to one row of moments per column pair, using pairwise-complete rows.

    Entry ``[a, b]`` of each matrix describes column ``a`` over rows where ``b`` is also non-null.
    """
    column_names = None
    count = sums = squares = products = 0.0
    offset = minima = maxima = np.nan
    for batch in batches:
        column_names = batch.columns
        values = batch.to_numpy(dtype=float, na_value=np.nan)
        if np.isnan(offset).any():
            # Shift each column by its first available batch mean to avoid catastrophic cancellation.
            offset = np.where(np.isnan(offset), batch.mean(), offset)
        not_null = ~np.isnan(values)
        weights = not_null.astype(float)
        shifted = np.where(not_null, values - offset, 0.0)
        count = count + weights.T @ weights
        sums = sums + shifted.T @ weights
        squares = squares + (shifted**2).T @ weights
        products = products + shifted.T @ shifted
        minima = np.fmin(minima, _pairwise_extrema(np.fmin, values, not_null))
        maxima = np.fmax(maxima, _pairwise_extrema(np.fmax, values, not_null))
    if column_names is None:
        return
    a, b = np.triu_indices(len(column_names), k=1)
    means = sums / np.maximum(count, 1)
    columns = {
        "row_count": count[a, b].astype("int64"),
        "comoment": products[a, b] - sums[a, b] * means[b, a],
    }
    for suffix, col_idx, other_idx in (("a", a, b), ("b", b, a)):
        columns[f"feature_{suffix}"] = column_names[col_idx]
        columns[f"mean_{suffix}"] = offset[col_idx] + means[col_idx, other_idx]
        columns[f"scatter_{suffix}"] = (squares - sums * means)[col_idx, other_idx]
        columns[f"min_{suffix}"] = minima[col_idx, other_idx]
        columns[f"max_{suffix}"] = maxima[col_idx, other_idx]
    yield pd.DataFrame(columns)


def _pairwise_extrema(
    reducer: np.ufunc, values: np.ndarray, not_null: np.ndarray
) -> np.ndarray:
    column_extrema = reducer.reduce(values, initial=np.nan)
    return np.column_stack(
        [
            (
                column_extrema
                if row_mask.all()
                else reducer.reduce(values[row_mask], initial=np.nan)
            )
            for row_mask in not_null.T
        ]
    )
