"""Least-squares regression helpers. Regressors are stored as rows so that each is contiguous in memory."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SINGULAR_TOLERANCE = 1e-12


def lag_matrix(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return one row per lag from 0 to ``max_lag``, keeping only the time steps where all lags are available."""
    return sliding_window_view(values, len(values) - max_lag)[::-1]


def harmonics(hours: np.ndarray, period: int, n_harmonics: int) -> np.ndarray:
    """Return alternating cosine and sine rows for the first ``n_harmonics`` harmonics of ``period``."""
    angles = np.outer(np.arange(1, n_harmonics + 1), np.arange(period)) * (
        2 * np.pi / period
    )
    one_period = np.stack([np.cos(angles), np.sin(angles)], axis=1).reshape(
        2 * n_harmonics, period
    )
    return one_period[:, hours % period]


def least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, returning the minimum-norm solution if they are rank deficient."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    # Determine the rank after scaling so that a regressor is never dropped just because of its units.
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > _SINGULAR_TOLERANCE * eigenvalues.max(initial=0.0)
    solution = (
        eigenvectors[:, is_nonzero]
        @ (eigenvectors[:, is_nonzero].T @ (moments / scale) / eigenvalues[is_nonzero])
        / scale
    )
    if is_nonzero.all():
        return solution
    null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero] / scale[:, None]).Q
    return solution - null_basis @ (null_basis.T @ solution)
