"""Additive seasonal exponential smoothing (Holt-Winters)."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spokeflow.models.filters import LinearRecurrence
from spokeflow.models.per_station import map_stations
from spokeflow.operators.series import StationSeries

STATE_SCHEMA = "alpha double, beta double, gamma double, mse double, base_level double, trend double, season array<double>"

_ALPHA_GRID = (0.0, 0.01, 0.05, 0.2, 0.6)
_GAMMA_GRID = (0.0, 0.01, 0.05, 0.2, 0.4)
_BETA_GRID = (0.0, 0.01)
_LEVEL_TREND_TRANSITION = np.array([[1.0, 1.0], [0.0, 1.0]])


class SmoothingState(NamedTuple):
    """Fitted smoothing parameters and final state. ``season`` starts at the first forecast hour."""

    alpha: float
    beta: float | None
    gamma: float
    mse: float
    base_level: float
    trend: float
    season: np.ndarray

    def ahead(self, horizon: int) -> np.ndarray:
        """Forecast the next ``horizon`` hours."""
        return (
            self.base_level
            + np.arange(1, horizon + 1) * self.trend
            + np.resize(self.season, horizon)
        )


def _grid_search(
    values: np.ndarray,
    season_length: int,
    alphas: Sequence[float],
    betas: Sequence[float],
    gammas: Sequence[float],
) -> SmoothingState:
    """Evaluate all parameter combinations in one vectorised pass and return the final state of the best fit.

    Each seasonal component is used once per season, so a full season runs as one block of the recurrence.
    Arrays are indexed by (alpha, beta) pair, then by gamma.
    """
    pairs = np.array(list(product(alphas, betas)))
    gamma = np.array(gammas)[:, None]
    recurrences = [
        LinearRecurrence(
            _LEVEL_TREND_TRANSITION, np.array([alpha, alpha * beta]), np.ones(2)
        )
        for alpha, beta in pairs
    ]
    block_sizes = {season_length, len(values) % season_length} - {0}
    block_matrices = {
        size: np.stack([recurrence.block(size) for recurrence in recurrences])
        for size in block_sizes
    }

    level = values[:season_length].mean()
    seasonals = np.tile(values[:season_length] - level, (len(pairs), len(gammas), 1))
    level_and_trend = np.tile([level, 0.0], (len(pairs), len(gammas), 1))
    sse = np.zeros_like(seasonals)
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(season_length, len(values), season_length):
            size = min(season_length, len(values) - start)
            deseasonalised = values[start : start + size] - seasonals[..., :size]
            block_output = (
                np.concatenate([deseasonalised, level_and_trend], axis=2)
                @ block_matrices[size]
            )
            errors, level_and_trend = block_output[..., :size], block_output[..., size:]
            seasonals[..., :size] += gamma * errors
            sse[..., :size] += errors * errors
        mse = sse.sum(axis=2) / (len(values) - season_length)

    is_valid = np.isfinite(mse) & (pairs[:, :1] + gamma.T <= 1)
    best_index = np.unravel_index(np.where(is_valid, mse, np.inf).argmin(), mse.shape)
    next_seasonals = np.roll(seasonals[best_index], -len(values))
    return SmoothingState(
        *pairs[best_index[0]],
        gammas[best_index[1]],
        mse[best_index],
        *level_and_trend[best_index],
        next_seasonals,
    )


def _refine_grid(coarse_value: float) -> list[float]:
    if coarse_value == 0:
        return [0.0, 0.0003, 0.001, 0.003]
    return [min(coarse_value * factor, 1.0) for factor in (1.0, 0.3, 0.6, 1.5, 2.2)]


def fit_series(values: np.ndarray, season_length: int, trend: bool) -> SmoothingState:
    """Fit one series using a coarse grid search, then a finer search around the best parameters."""
    if len(values) <= season_length:
        raise ValueError(
            f"smoothing with a season of {season_length} hours needs a longer series than {len(values)}"
        )
    coarse_fit = _grid_search(values, season_length, _ALPHA_GRID, [0.0], _GAMMA_GRID)
    fine_fit = _grid_search(
        values,
        season_length,
        _refine_grid(coarse_fit.alpha),
        _BETA_GRID if trend else [0.0],
        _refine_grid(coarse_fit.gamma),
    )
    return fine_fit if trend else fine_fit._replace(beta=None)


def fit_smoothing(
    series: StationSeries, season_length: int, trend: bool = False
) -> DataFrame:
    """Return one fitted smoothing state per station, with the columns in ``STATE_SCHEMA``."""

    def fit(balances: np.ndarray) -> dict:
        return fit_series(balances, season_length, trend)._asdict()

    return map_stations(series.frame, fit, ["balances"], STATE_SCHEMA)
