"""Regression on month effects and a linear trend, with ARMA errors.

A batch of series is stored as one flat array of months, so no series is padded to the longest.
"""

import numpy as np
import pandas as pd

from demandloom.kernels.arma_orders import GRAM_SIZE, MAX_P, MAX_Q, select_order_by_aic

_MAX_LAG = max(MAX_P, MAX_Q)


def fit(times: pd.Series, sales: pd.Series) -> pd.DataFrame:
    """Return each series' monthly means, slope, ARMA error model and final ARMA state.

    ``times`` holds ascending month indices, where ``index % 12 == 1`` is January.
    """
    trend_stats, errors, n_months = _fit_seasonal_trend(times, sales)
    gram = _lagged_cross_products(errors, n_months)
    arma = select_order_by_aic(gram, times.map(len).to_numpy())
    latest_errors, latest_shocks = _compute_final_states(
        errors, n_months, _stack_arma_coefficients(arma)
    ).swapaxes(0, 1)
    return trend_stats.join(arma).assign(
        squared_errors=gram[:, 0, 0],
        errors=list(latest_errors),
        shocks=list(latest_shocks),
    )


def unfold(models: pd.DataFrame, horizon: pd.Series) -> pd.DataFrame:
    """Forecast each model's ``errors`` and their ``variances``, assuming unit-variance shocks."""
    states = np.stack([np.stack(models[name]) for name in ("errors", "shocks")], axis=1)
    coefs, impulse_states, horizon = (
        _stack_arma_coefficients(models),
        np.zeros(states.shape),
        horizon.clip(lower=0),
    )
    paths = np.zeros((2, len(models), horizon.max()))
    for step in range(paths.shape[2]):
        paths[0, :, step] = _advance_states(states, coefs, np.nan)
        paths[1, :, step] = _advance_states(
            impulse_states, coefs, np.nan if step else 1.0
        )
    forecasts = {"errors": paths[0], "variances": np.cumsum(paths[1] ** 2, axis=1)}
    return pd.DataFrame(
        {
            name: [row[:h] for row, h in zip(rows, horizon)]
            for name, rows in forecasts.items()
        }
    )


def _fit_seasonal_trend(
    times: pd.Series, sales: pd.Series
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Fit least squares in two steps: demean by calendar month, then fit one slope per series.

    Returns the per-series statistics, the errors for all months (NaN for missing months), and the
    number of months each series spans.
    """
    sizes = times.map(len).to_numpy()
    series_idx = np.repeat(np.arange(len(sizes)), sizes)
    flat_times, flat_sales = (
        np.concatenate(column.to_numpy()) for column in (times, sales)
    )
    month_key = 12 * series_idx + (flat_times - 1) % 12
    counts = np.bincount(month_key, minlength=12 * len(sizes))
    means = [
        np.bincount(month_key, values, len(counts)) / np.maximum(counts, 1)
        for values in (flat_times, flat_sales)
    ]
    demeaned_times = flat_times - means[0][month_key]
    demeaned_sales = flat_sales - means[1][month_key]
    time_scatter = np.bincount(series_idx, demeaned_times * demeaned_times)
    slope = np.bincount(series_idx, demeaned_times * demeaned_sales) / np.where(
        time_scatter > 0, time_scatter, np.inf
    )

    starts = sizes.cumsum() - sizes
    month_deltas = np.maximum(np.diff(flat_times, prepend=0), 1)
    month_deltas[starts] = 1
    errors = np.full(month_deltas.sum(), np.nan)
    errors[month_deltas.cumsum() - 1] = (
        demeaned_sales - slope[series_idx] * demeaned_times
    )
    monthly_stats = zip(("counts", "mean_times", "mean_sales"), (counts, *means))
    trend_stats = {name: list(values.reshape(-1, 12)) for name, values in monthly_stats}
    trend_stats |= {"slope": slope, "time_scatter": time_scatter}
    return pd.DataFrame(trend_stats), errors, np.add.reduceat(month_deltas, starts)


def _lagged_cross_products(errors: np.ndarray, n_months: np.ndarray) -> np.ndarray:
    """Return each series' Gram matrix of the errors and their lags, skipping missing months."""
    starts = n_months.cumsum() - n_months
    is_observed = ~np.isnan(errors)
    filled = np.nan_to_num(errors)
    month_offset = np.arange(len(errors)) - np.repeat(starts, n_months)
    lags = [
        np.roll(filled, lag) * (is_observed & (month_offset >= lag))
        for lag in range(GRAM_SIZE)
    ]
    gram = np.empty((len(n_months), GRAM_SIZE, GRAM_SIZE))
    for i, j in zip(*np.triu_indices(GRAM_SIZE)):
        sums = np.add.reduceat(lags[i] * lags[j], starts)
        gram[:, i, j] = gram[:, j, i] = sums
    return gram


def _compute_final_states(
    errors: np.ndarray, n_months: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return each series' latest errors and shocks, newest first, in the shape of ``coefs``."""
    longest_first = np.argsort(-n_months, kind="stable")
    starts = (n_months.cumsum() - n_months)[longest_first]
    n_months = n_months[longest_first]
    coefs, states = coefs[longest_first], np.zeros(coefs.shape)
    for month_offset, n_active in enumerate(
        np.searchsorted(-n_months, -np.arange(n_months[0]))
    ):
        _advance_states(
            states[:n_active],
            coefs[:n_active],
            errors[starts[:n_active] + month_offset],
        )
    return states[np.argsort(longest_first)]


def _stack_arma_coefficients(models: pd.DataFrame) -> np.ndarray:
    """Stack the zero-padded ``ar`` and ``ma`` coefficients by model, polynomial and lag."""
    coefs = np.zeros((len(models), 2, _MAX_LAG))
    for poly_idx, name in enumerate(("ar", "ma")):
        lag_mask = np.arange(_MAX_LAG) < models[name].map(len).to_numpy()[:, None]
        coefs[:, poly_idx][lag_mask] = np.concatenate(models[name].to_numpy())
    return coefs


def _advance_states(
    states: np.ndarray, coefs: np.ndarray, error: np.ndarray | float
) -> np.ndarray:
    """Advance the states one month in place, replacing a NaN ``error`` with its expected value."""
    expected = np.einsum("ijk,ijk->i", states, coefs)
    error = np.where(np.isnan(error), expected, error)
    states[:, :, 1:] = states[:, :, :-1]
    states[:, 0, 0], states[:, 1, 0] = error, error - expected
    return error
