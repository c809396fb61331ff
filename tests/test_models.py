"""Tests for baselines, smoothing models and diagnostics against simple reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from spokeflow.models.filters import LinearRecurrence, invert_moving_average
from spokeflow.models.regression import least_squares
from spokeflow.plans import demand, forecasting, series
from spokeflow.sources.model_store import ModelStore
from tests.stepwise import (
    N_TEST,
    N_TRAIN,
    N_VAL,
    assert_close,
    lag_columns,
    lowest_grid_mse,
    pair_series_with_results,
    ols_residuals,
    run_holt_winters,
)
from tests.support import as_pandas, run_reference_query


def fourier_forecast(train):
    hours = np.arange(N_TRAIN + N_VAL)
    regressors = np.column_stack(
        [hours**0, hours, np.sin(hours * np.pi / 12), np.cos(hours * np.pi / 12)]
    )
    return regressors[N_TRAIN:] @ np.linalg.lstsq(regressors[:N_TRAIN], train)[0]


@pytest.mark.parametrize("length", [1, 31, 32, 33, 47, 48, 49, 1000])
def test_blockwise_recurrence_matches_sequential_reference(length):
    values = np.random.default_rng(length).normal(size=length)
    recurrence = LinearRecurrence(
        np.array([[1, 1], [0, 0.9]]), np.array([0.3, 0.02]), np.array([1, 0.9])
    )
    state, errors = np.zeros(2), []
    for value in values:
        errors.append(value - recurrence.readout @ state)
        state = recurrence.transition @ state + recurrence.gain * errors[-1]
    assert_close(recurrence.errors(values), errors)
    assert_close(invert_moving_average(values, [-1.0]), np.cumsum(values))


def test_least_squares_returns_minimum_norm_solution():
    samples = np.random.default_rng(0).normal(size=(50, 3))
    regressors = np.column_stack(
        [samples[:, 0], samples[:, 0] * 100, samples[:, 1] * 1e-7, np.zeros(50)]
    )
    expected = np.linalg.lstsq(regressors, samples[:, 2])[0]
    assert_allclose(
        least_squares(regressors.T @ regressors, regressors.T @ samples[:, 2])[1:],
        expected[1:],
        rtol=0.05,
    )
    assert_close(least_squares(np.ones((2, 2)), np.array([4.0, 4.0])), [2, 2])


def test_partial_autocorrelation_solves_yule_walker(spark, data_dir):
    for values, rows in pair_series_with_results(
        series.balance_pacf(spark, data_dir), data_dir, "lag_hours"
    ):
        deviations = values[:N_TRAIN] - values[:N_TRAIN].mean()
        assert list(rows.lag_hours) == list(range(1, 51))
        if not deviations.any():
            assert rows.pacf.isna().all()
            continue
        lag_products = np.array(
            [deviations[lag:] @ deviations[: N_TRAIN - lag] for lag in range(51)]
        )
        acf = lag_products / lag_products[0]
        toeplitz = acf[np.abs(np.subtract.outer(range(50), range(50)))]
        assert_close(
            rows.pacf,
            [
                np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]
                for lag in range(1, 51)
            ],
        )


@pytest.mark.parametrize("trend", [True, False])
def test_adf_matches_separate_ols_regressions(spark, data_dir, trend):
    def build_regression_inputs(values, n_lags):
        diffs = np.diff(values)
        n_obs = len(values) - 1 - n_lags
        base_regressors = [values[n_lags:-1], np.ones(n_obs), np.linspace(0, 1, n_obs)][
            : 2 + trend
        ]
        return (
            np.column_stack(
                [*base_regressors, lag_columns(diffs, range(1, n_lags + 1), n_lags)]
            ),
            diffs[n_lags:],
        )

    for values, rows in pair_series_with_results(
        series.stationarity_test(spark, data_dir, trend=trend), data_dir
    ):
        row, (regressors, target) = rows.iloc[0], build_regression_inputs(values, 51)
        r_factor = np.linalg.qr(np.column_stack([regressors, target]), mode="r")
        if np.linalg.matrix_rank(r_factor) < len(r_factor):
            assert row.drop("station").isna().all()
            continue
        sse = [
            np.sum(ols_residuals(r_factor[:, -1], r_factor[:, : 2 + trend + lags]) ** 2)
            for lags in range(52)
        ]
        assert row.used_lags == np.argmin(len(target) * np.log(sse) + 2 * np.arange(52))
        regressors, target = build_regression_inputs(values, int(row.used_lags))
        variance = np.sum(ols_residuals(target, regressors) ** 2) / (
            len(target) - regressors.shape[1]
        )
        standard_error = np.sqrt(
            variance * np.linalg.inv(regressors.T @ regressors)[0, 0]
        )
        statistic = np.linalg.lstsq(regressors, target)[0][0] / standard_error
        assert_close([row.n_obs, row.adf_stat], [len(target), statistic])
        assert row.stationary == (statistic <= (-3.41 if trend else -2.86))


def test_fourier_forecast_matches_least_squares_fit(spark, data_dir):
    for values, rows in pair_series_with_results(
        forecasting.fourier_forecast(spark, data_dir), data_dir, "startdate"
    ):
        assert_close(
            [rows.actual, rows.forecast],
            [values[N_TRAIN:-N_TEST], fourier_forecast(values[:N_TRAIN])],
        )


def test_weekly_smoothing_matches_reference_and_is_no_worse_than_grid_search(
    spark, data_dir
):
    stations = pair_series_with_results(
        forecasting.deploy_weekly_smoothing(spark, data_dir), data_dir, "startdate"
    )
    for (values, rows), grid_mse in zip(
        stations, lowest_grid_mse([values for values, _ in stations], 168)
    ):
        row = rows.iloc[0]
        mse, forecasts = run_holt_winters(values, 168, row.alpha, 0, row.gamma, 168)
        assert row.startdate == pd.Timestamp("2023-06-19 01:00")
        assert 0 <= row.alpha <= 1 - row.gamma <= 1
        assert mse <= grid_mse * (1 + 1e-9)
        assert_close([row.mse, *rows.forecast], [mse, *forecasts])


def test_trend_smoothing_matches_reference_and_is_no_worse_than_grid_search(
    spark, data_dir
):
    stations = pair_series_with_results(
        forecasting.trend_smoothing_forecast(spark, data_dir), data_dir, "startdate"
    )
    for (values, rows), grid_mse in zip(
        stations, lowest_grid_mse([values[:N_TRAIN] for values, _ in stations], 24)
    ):
        row = rows.iloc[0]
        mse, forecasts = run_holt_winters(
            values[:N_TRAIN], 24, row.alpha, row.beta, row.gamma, N_VAL
        )
        assert row.startdate == pd.Timestamp("2022-12-31")
        assert mse <= grid_mse * (1 + 1e-9)
        assert_close([row.mse, *rows.forecast], [mse, *forecasts])


def test_leaderboard_scores_all_models_and_flags_one_as_best(
    spark, data_dir, output_dir
):
    leaderboard_df = forecasting.model_leaderboard(
        spark, data_dir, output_dir=output_dir
    )
    for values, rows in pair_series_with_results(
        leaderboard_df, data_dir, "mse", "model"
    ):
        train = values[:N_TRAIN]
        params = rows.set_index("model")[["alpha", "beta", "gamma"]]
        forecasts = {
            "naive_1": train[-1],
            "naive_24": np.resize(train[-24:], N_VAL),
            "naive_adjusted": np.resize(train[-24:], N_VAL) - train[-1],
            "fourier": fourier_forecast(train),
            "trend_smoothing": run_holt_winters(
                train, 24, *params.loc["trend_smoothing"], N_VAL
            )[1],
            "weekly_smoothing": run_holt_winters(
                train, 168, *params.loc["weekly_smoothing"].fillna(0), N_VAL
            )[1],
        }
        errors = np.array(
            [values[N_TRAIN:-N_TEST] - forecasts[model] for model in rows.model]
        )
        mse = np.mean(errors**2, axis=1)
        mae = np.abs(errors).mean(axis=1)
        assert_close([rows.mse, rows.rmse**2, rows.mae], [mse, mse, mae])
        assert list(rows.best) == [True] + [False] * 5
        assert list(params.count()) == [2, 1, 2]
    assert ModelStore(spark, output_dir).runs.read().count() == leaderboard_df.count()


def test_demand_model_is_no_worse_than_hour_of_day_mean(spark, data_dir, output_dir):
    result_pdf = as_pandas(
        demand.city_demand_model(spark, data_dir, output_dir=output_dir), "startdate"
    )
    windows_pdf = (
        run_reference_query(data_dir, "demand_windows")
        .to_pandas()
        .sort_values("startdate", ignore_index=True)
    )
    assert result_pdf[["startdate", "split", "target"]].equals(
        windows_pdf[["startdate", "split", "target"]]
    )
    assert np.isfinite(result_pdf.prediction).all()
    train_pdf = result_pdf.assign(
        last_hour=[rows[-1][9] for rows in windows_pdf.features]
    ).query("split == 'train'")
    baseline = train_pdf.groupby("last_hour").target.transform("mean")
    assert np.mean((train_pdf.target - train_pdf.prediction) ** 2) <= np.mean(
        (train_pdf.target - baseline) ** 2
    )
    store = ModelStore(spark, output_dir)
    assert (store.models.read().count(), store.runs.read().count()) == (1, 2)
