"""Step-by-step reference implementations of the models, used to validate the optimized versions."""

from itertools import product

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from tests.support import as_pandas, balances

N_TRAIN, N_VAL, N_TEST = 26_280, 3_984, 97


def assert_close(actual, expected):
    assert_allclose(np.asarray(actual, float), expected, rtol=1e-7, atol=1e-8)


def pair_series_with_results(
    result_df: DataFrame, data_dir: str, *sort_columns: str
) -> list[tuple[np.ndarray, pd.DataFrame]]:
    """Pair each station's observed series with its result rows, asserting that both cover the same stations."""
    rows = as_pandas(result_df, "station", *sort_columns)
    assert set(rows.station) == set(balances(data_dir))
    return [
        (balances(data_dir)[station], station_rows)
        for station, station_rows in rows.groupby("station")
    ]


def lag_columns(values, lags, start):
    columns = [values[start - lag : len(values) - lag] for lag in lags]
    return np.array(columns).reshape(len(lags), len(values) - start).T


def ols_residuals(target, regressors):
    return target - regressors @ np.linalg.lstsq(regressors, target)[0]


def invert_ma_filter(values, coefficients):
    errors = list(np.zeros((len(coefficients), *np.shape(values)[1:])))
    for value in values:
        errors.append(
            value
            - sum(
                coefficient * errors[-1 - offset]
                for offset, coefficient in enumerate(coefficients)
            )
        )
    return np.array(errors[len(coefficients) :])


def run_holt_winters(values, season_length, alpha, beta, gamma, horizon):
    """Return the MSE and forecasts for one set of smoothing parameters."""
    alpha, beta, gamma, values = (
        float(alpha),
        float(beta),
        float(gamma),
        values.tolist(),
    )
    level, trend, sse = sum(values[:season_length]) / season_length, 0.0, 0.0
    seasonal = [value - level for value in values[:season_length]]
    for hour in range(season_length, len(values)):
        error = values[hour] - level - trend - seasonal[hour % season_length]
        level, trend, sse = (
            level + trend + alpha * error,
            trend + alpha * beta * error,
            sse + error * error,
        )
        seasonal[hour % season_length] += gamma * error
    forecasts = [
        level + step * trend + seasonal[(len(values) - 1 + step) % season_length]
        for step in range(1, horizon + 1)
    ]
    return sse / (len(values) - season_length), forecasts


def lowest_grid_mse(series, season_length):
    """Return each series' lowest MSE over a small grid of smoothing parameters, with no trend component."""
    alpha, gamma = np.array(list(product((0, 0.01, 0.05, 0.2), repeat=2))).T
    values = np.transpose(series)[:, :, None]
    level = values[:season_length].mean(axis=0) + np.zeros_like(alpha)
    sse = 0
    seasonal = values[:season_length] - level
    for hour in range(season_length, len(values)):
        error = values[hour] - level - seasonal[hour % season_length]
        level, sse = level + alpha * error, sse + error**2
        seasonal[hour % season_length] += gamma * error
    return sse.min(axis=1) / (len(values) - season_length)


def run_sarima(values, shocks, coefficients, n_observed, n_total):
    """Return forecasts after the first ``n_observed`` months and in-sample residuals, using a seasonal period of 12."""
    ar, sar, ma, sma = coefficients
    y = [*values, *[0] * n_total]
    e = [*shocks, *[0] * n_total]
    for t in range(13, n_total):
        predicted = ar * y[t - 1] + sar * y[t - 12] - ar * sar * y[t - 13]
        predicted += ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]
        y[t], e[t] = (
            (y[t], y[t] - predicted) if t < n_observed else (predicted + e[t], e[t])
        )
    return np.array(y[n_observed:n_total]), np.array(e[13:n_observed])
