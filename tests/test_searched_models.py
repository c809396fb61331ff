"""Test seasonal model search, coefficient tables, unit-root reports and forecasts against reference implementations."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spokeflow.models import comparison
from spokeflow.models.auto_seasonal import forecast_monthly
from spokeflow.models.per_station import map_stations
from spokeflow.models.seasonal_search import SeasonalSeries, Weights
from spokeflow.plans import forecasting
from tests.stepwise import (
    N_TEST,
    N_TRAIN,
    N_VAL,
    assert_close,
    lag_columns,
    pair_series_with_results,
    ols_residuals,
    run_holt_winters,
)
from tests.support import as_pandas, run_reference_query


def multiply_lag_polynomials(nonseasonal, seasonal, period):
    """Return the (lag, coefficient) terms of the product of two lag polynomials, excluding the constant."""
    terms = [
        (i + period * j, a * b)
        for i, a in enumerate([1, *nonseasonal])
        for j, b in enumerate([1, *seasonal])
    ]
    return [(lag, float(coef)) for lag, coef in terms[1:]]


def run_sarma_recursion(observed, offsets, ar=(), ma=(), sar=(), sma=(), period=24):
    """Return the in-sample SARMA residuals and the forecasts for the remaining steps in ``offsets``."""
    ar_terms = multiply_lag_polynomials(-np.array(ar), -np.array(sar), period)
    ma_terms = multiply_lag_polynomials(ma, sma, period)
    z, e = [0.0] * 99 + list(map(float, observed)), [0.0] * 99
    for t, offset in enumerate(np.asarray(offsets, float).tolist(), 99):
        predicted = (
            offset
            - sum(w * z[t - lag] for lag, w in ar_terms)
            + sum(w * e[t - lag] for lag, w in ma_terms)
        )
        z += [predicted] * (t == len(z))
        e.append(z[t] - predicted)
    return np.array(e[99 : 99 + len(observed)]), np.array(z[99 + len(observed) :])


def zero_padded_lags(values, n_lags):
    return lag_columns(
        np.append(np.zeros(n_lags), values), range(1, n_lags + 1), n_lags
    )


def dickey_fuller(values, n_lags, n_skipped, trend):
    diffs = lag_columns(np.diff(values), range(n_lags + 1), n_skipped)
    trend_terms = np.vander(np.arange(len(diffs)), 1 + trend)
    regressors = np.column_stack([values[n_skipped:-1], trend_terms, diffs[:, 1:]])
    rss = np.sum(ols_residuals(diffs[:, 0], regressors) ** 2)
    if np.linalg.matrix_rank(regressors) < regressors.shape[1] or rss < 1e-9:
        return rss, np.nan
    variance = (
        rss
        / (len(diffs) - regressors.shape[1])
        * np.linalg.inv(regressors.T @ regressors)[0, 0]
    )
    return rss, np.linalg.lstsq(regressors, diffs[:, 0])[0][0] / np.sqrt(variance)


def monthly_trips(data_dir):
    monthly = (
        run_reference_query(data_dir, "monthly_station_trips")
        .to_pandas()
        .sort_values("month_start")
    )
    return {
        station: rows.trips.to_numpy(float)[:41]
        for station, rows in monthly.groupby("station")
    }


def test_search_recovers_known_seasonal_coefficients():
    rng = np.random.default_rng(4)
    shocks = rng.normal(size=20_000)
    regressors = rng.normal(size=(2, 20_000))
    _, values = run_sarma_recursion(
        [], np.convolve(shocks, [1, 0.4])[:-1] - 2 * regressors[0], ar=[0.5], sar=[0.6]
    )
    series = SeasonalSeries(values, regressors, 24)
    best = series.search(series.linear_fits(Weights(), 1), (1, 2, 2, 2))[0].weights
    np.testing.assert_allclose(
        [best.ar[0], best.ma[0], best.sar[0], *best.beta],
        [0.5, 0.4, 0.6, -2, 0],
        atol=0.03,
    )


def test_monthly_forecast_extrapolates_constant_yearly_growth(spark):
    trips = [10 * (month % 12) + 7 * (month // 12) for month in range(50)]
    fit = forecast_monthly(
        spark.createDataFrame([(trips[:41],)], ["trips"]), "trips", 12, 9, (3, 2)
    ).first()
    assert_close([fit.forecast, fit.upper_bound], [trips[41:]] * 2)
    assert (fit.d, fit.intercept, fit.ar, fit.aic) == (0, pytest.approx(7), [], None)


def test_auto_model_metrics_match_recomputed_forecast_errors(spark, awkward_dir):
    tbats = as_pandas(forecasting.tbats_forecast(spark, awkward_dir), "startdate")
    for values, rows in pair_series_with_results(
        forecasting.auto_model_comparison(spark, awkward_dir), awkward_dir, "model"
    ):
        (arima, _, smoothing), diffs = rows.itertuples(), np.diff(values[:N_TRAIN])
        # Choose offsets that force the residuals of the first seven differences to zero.
        offsets = np.pad(
            run_sarma_recursion(diffs[:7], [0] * 7, arima.ar)[0],
            (0, N_TRAIN + N_VAL - 8),
        )
        forecasts = [
            values[N_TRAIN - 1]
            + np.cumsum(run_sarma_recursion(diffs, offsets, arima.ar, arima.ma)[1]),
            tbats.forecast[tbats.station == arima.station],
            run_holt_winters(
                values[:N_TRAIN],
                24,
                smoothing.alpha,
                smoothing.beta,
                smoothing.gamma,
                N_VAL,
            )[1],
        ]
        errors = values[N_TRAIN:-N_TEST] - np.array(forecasts)
        assert list(rows.model) == ["auto_arima", "tbats", "trend_smoothing"]
        assert_close(
            [rows.mae, rows.mse],
            [np.abs(errors).mean(axis=1), np.mean(errors**2, axis=1)],
        )
        assert list(rows.index[rows.best]) == [rows.mae.idxmin()]


def test_comparison_fits_one_row_per_station_and_model(spark, monkeypatch):
    captured_dfs = []

    def spy_map_stations(df, *args):
        captured_dfs.append(df)
        return map_stations(df, *args)

    monkeypatch.setattr(comparison, "map_stations", spy_map_stations)
    values = np.random.default_rng(2).normal(size=504).tolist()
    holdout_df = spark.createDataFrame(
        [("a", values[:480], values[480:])], ["station", "train", "actual"]
    )
    ranked = comparison.compare_auto_models(holdout_df, 24, 2).collect()
    assert [df.count() for df in captured_dfs] == [3]
    assert sorted(row.model for row in ranked) == [
        "auto_arima",
        "tbats",
        "trend_smoothing",
    ]
