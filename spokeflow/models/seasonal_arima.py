"""Seasonal ARIMA with all orders limited to 0 or 1, for short series such as monthly totals."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.models.arma import INTERVAL_SCHEMA, Outlook
from spokeflow.models.per_station import map_stations
from spokeflow.models.regression import lag_matrix

COEFFICIENTS = ("ar", "sar", "ma", "sma")
ORDERS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")

_SCHEMA = f"{INTERVAL_SCHEMA}, ar double, sar double, ma double, sma double, mse double, residuals array<double>"
_CANDIDATE_SCHEMA = (
    "struct<p int, seasonal_p int, q int, seasonal_q int, ar double, sar double, ma double, sma double, "
    "n_fitted int, n_obs int, mse double>"
)

_GRID = np.array(list(product((0.0, -0.5, 0.5, 0.9), repeat=len(COEFFICIENTS))))
_SEARCH_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=len(COEFFICIENTS))))
_TERM_MASKS = np.array(list(product((0, 1), repeat=len(COEFFICIENTS))))
_STEP_SIZES = 0.25 * 0.7 ** np.arange(14)


def _residuals(
    values: np.ndarray,
    season_length: int,
    candidates: np.ndarray,
    start_indices: np.ndarray,
) -> np.ndarray:
    """Compute residuals by time step (rows) and candidate (columns), with 0 before each candidate's start index."""
    ar, sar, ma, sma = candidates.T
    max_lag = season_length + 1
    lags = lag_matrix(np.append(np.zeros(max_lag), values), max_lag)[:, :, None]
    residuals = np.zeros((max_lag + len(values), len(candidates)))
    residuals[max_lag:] = (
        lags[0] - ar * lags[1] - sar * (lags[season_length] - ar * lags[max_lag])
    )
    residuals[max_lag:] *= np.arange(len(values))[:, None] >= start_indices
    for t in range(max_lag + start_indices.min(), len(residuals)):
        residuals[t] -= ma * residuals[t - 1] + sma * (
            residuals[t - season_length] + ma * residuals[t - max_lag]
        )
    return residuals[max_lag:]


def _fit_coefficients(
    values: np.ndarray,
    season_length: int,
    term_masks: np.ndarray,
    start_indices: np.ndarray,
) -> np.ndarray:
    """Fit the coefficients of one model per row of ``term_masks``, where 1 marks an included term.

    Each model is initialised by grid search, then refined by pattern search with a decreasing step size.
    """

    def select_best(trial_points: np.ndarray) -> np.ndarray:
        candidates = np.where(term_masks[:, None, :], trial_points, 0.0)
        flat_candidates = candidates.reshape(-1, len(COEFFICIENTS))
        flat_starts = np.repeat(start_indices, candidates.shape[1])
        sse = (
            _residuals(values, season_length, flat_candidates, flat_starts) ** 2
        ).sum(axis=0)
        return candidates[
            np.arange(len(term_masks)), sse.reshape(len(term_masks), -1).argmin(axis=1)
        ]

    best = select_best(_GRID)
    for step_size in _STEP_SIZES:
        best = select_best(
            np.clip(best[:, None, :] + step_size * _SEARCH_DIRECTIONS, -1, 1)
        )
    return best


def _lag_coefficients(
    nonseasonal: float, seasonal: float, season_length: int
) -> np.ndarray:
    """Multiply a non-seasonal and a seasonal lag polynomial and return the coefficients from lag 1 onwards."""
    return np.convolve([1, nonseasonal], [1, *np.zeros(season_length - 1), seasonal])[
        1:
    ]


def fit_sarima(
    df: DataFrame, column: str, season_length: int, horizon: int
) -> DataFrame:
    """Fit SARIMA(1,0,1)(1,0,1) to each array in ``column``.

    Returns the coefficients, ``mse``, ``residuals`` and forecast intervals.
    """

    def fit(values: np.ndarray) -> dict:
        start_index = np.array([season_length + 1])
        ar, sar, ma, sma = weights = _fit_coefficients(
            values, season_length, np.ones((1, len(COEFFICIENTS))), start_index
        )[0]
        residuals = _residuals(values, season_length, weights[None, :], start_index)[
            season_length + 1 :, 0
        ]
        mse = np.mean(residuals**2)
        expanded_ar = -_lag_coefficients(-ar, -sar, season_length)
        expanded_ma = _lag_coefficients(ma, sma, season_length)
        intervals = Outlook.of(
            values, expanded_ar, residuals, expanded_ma, np.zeros(horizon)
        ).with_intervals(mse)
        return {
            **intervals,
            **dict(zip(COEFFICIENTS, weights)),
            "mse": mse,
            "residuals": residuals,
        }

    return map_stations(df, fit, [column], _SCHEMA)


def _difference(column: str, lag: int, order_col: str) -> Column:
    """Difference the array at ``lag`` where ``order_col`` is 1; otherwise return it unchanged."""
    length = F.array_size(column) - lag
    diffs = F.zip_with(
        F.slice(column, lag + 1, length),
        F.slice(column, 1, length),
        lambda current, lagged: current - lagged,
    )
    return F.when(F.col(order_col) == 1, diffs).otherwise(F.col(column))


def rank_orders(df: DataFrame, column: str, season_length: int) -> DataFrame:
    """Fit all 64 combinations of ``ORDERS`` in {0, 1} to each station's series, with the AIC rank in ``place``.

    Each candidate is fitted on the ``n_fitted`` time steps where its lags are available. All candidates are then
    scored on the same ``n_obs`` steps that remain after regular and seasonal differencing, with presample lags
    treated as 0. A perfect fit has a null AIC, which ranks first.
    """

    def fit(values: np.ndarray, n_obs: int) -> dict:
        start_indices = np.minimum(
            _TERM_MASKS[:, :2] @ [1, season_length], len(values) - n_obs
        )
        weights = _fit_coefficients(values, season_length, _TERM_MASKS, start_indices)
        mse_values = np.mean(
            _residuals(values, season_length, weights, start_indices)[-n_obs:] ** 2,
            axis=0,
        )
        fits = zip(_TERM_MASKS, weights, len(values) - start_indices, mse_values)
        return {
            "fits": [
                (*orders, *coefficients, n_fitted, n_obs, mse)
                for orders, coefficients, n_fitted, mse in fits
            ]
        }

    return (
        df.withColumn("n_obs", F.array_size(column) - season_length - 1)
        .withColumn("d", F.explode(F.lit([0, 1])))
        .withColumn(column, _difference(column, 1, "d"))
        .withColumn("seasonal_d", F.explode(F.lit([0, 1])))
        .withColumn(column, _difference(column, season_length, "seasonal_d"))
        .transform(
            map_stations, fit, [column, "n_obs"], f"fits array<{_CANDIDATE_SCHEMA}>"
        )
        .select("station", "d", "seasonal_d", F.inline("fits"))
        .withColumn(
            "aic", F.expr("n_obs * ln(mse) + 2 * (p + q + seasonal_p + seasonal_q + 1)")
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("station").orderBy("aic", *ORDERS)),
        )
        .select(
            "station",
            "place",
            *ORDERS,
            *COEFFICIENTS,
            "n_fitted",
            "n_obs",
            "mse",
            "aic",
        )
    )
