"""ARMA order selection by two-stage Hannan-Rissanen (1982) regression on Gram matrices."""

from itertools import product

import numpy as np
import pandas as pd

MAX_P, MAX_Q = 3, 2
# Order of the long autoregression whose residuals approximate the unobserved shocks.
LONG_AR_ORDER = 6
# The current value plus all lags needed to estimate the oldest lagged shock.
GRAM_SIZE = 1 + LONG_AR_ORDER + MAX_Q

_MAX_ROOT = 0.98
_MIN_VARIANCE = 1e-8
_RANK_TOLERANCE = 1e-10


def select_order_by_aic(gram: np.ndarray, n_obs: np.ndarray) -> pd.DataFrame:
    """Return each series' lowest-AIC ARMA coefficients and its sum of ``squared_shocks``.

    ``gram`` holds the cross products of a value and its lags over ``n_obs`` observations.
    Non-stationary, non-invertible and non-finite candidates are skipped; white noise is always
    available as a fallback.
    """
    gram = _extend_gram_with_shocks(gram)

    orders = sorted(product(range(MAX_P + 1), range(MAX_Q + 1)), key=sum)
    fits, aics = [], []
    for p, q in orders:
        coefs, rss = _solve_least_squares(
            gram, [*range(1, p + 1), *range(MAX_P + 1, MAX_P + q + 1)]
        )
        variance = np.maximum(rss / n_obs, _MIN_VARIANCE)
        aic = n_obs * (np.log(2 * np.pi * variance) + 1) + 2 * (p + q + 1)
        is_valid = (
            _is_stable(coefs[:, :p]) & _is_stable(-coefs[:, p:]) & np.isfinite(aic)
        )
        fits.append((coefs[:, :p], coefs[:, p:], rss, aic))
        aics.append(np.where(is_valid, aic, np.inf))
    best_orders = enumerate(np.argmin(aics, axis=0))
    best_fits = [
        [field[series_idx] for field in fits[order_idx]]
        for series_idx, order_idx in best_orders
    ]
    return pd.DataFrame(best_fits, columns=["ar", "ma", "squared_shocks", "aic"])


def _extend_gram_with_shocks(gram: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the value, its first ``MAX_P`` lags and the lagged shocks.

    Each shock is a linear combination of lagged values, so no second pass over the data is needed.
    """
    ar_coefs, _ = _solve_least_squares(gram, list(range(1, LONG_AR_ORDER + 1)))
    transform = np.zeros((len(gram), 1 + MAX_P + MAX_Q, GRAM_SIZE))
    transform[:, : MAX_P + 1] = np.eye(MAX_P + 1, GRAM_SIZE)
    for lag in range(1, MAX_Q + 1):
        transform[:, MAX_P + lag, lag] = 1.0
        transform[:, MAX_P + lag, lag + 1 : lag + 1 + LONG_AR_ORDER] = -ar_coefs
    return transform @ gram @ transform.mT


def _solve_least_squares(
    gram: np.ndarray, regressors: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Regress column 0 on ``regressors``; return the coefficients and residual sum of squares."""
    xty = gram[:, regressors, :1]
    xtx_inv = np.linalg.pinv(
        gram[:, regressors][:, :, regressors], _RANK_TOLERANCE, hermitian=True
    )
    coefs = xtx_inv @ xty
    return coefs[:, :, 0], np.maximum(
        gram[:, 0, 0] - (coefs * xty).sum(axis=(1, 2)), 0.0
    )


def _is_stable(coefs: np.ndarray) -> np.ndarray:
    """Check whether each row of coefficients defines a stable recursion (Schur-Cohn test)."""
    poly_coefs = -coefs.T / _MAX_ROOT ** np.arange(1, coefs.shape[1] + 1)[:, None]
    is_stable = np.ones(len(coefs), bool)
    while len(poly_coefs):
        is_stable &= np.abs(poly_coefs[-1]) < 1
        reflection = np.where(is_stable, poly_coefs[-1], 0.0)
        remaining = poly_coefs[:-1]
        poly_coefs = (remaining - reflection * remaining[::-1]) / (1 - reflection**2)
    return is_stable
