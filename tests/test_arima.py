"""Tests for the ARIMA model family against reference implementations of the model equations."""

import numpy as np
import pandas as pd
import pytest

from spokeflow.models import arma
from spokeflow.models.arma import Outlook, refine
from spokeflow.models.order_search import best_fit
from spokeflow.models.seasonal_arima import rank_orders
from spokeflow.sources.tables import Table
from tests.stepwise import (
    assert_close,
)


def test_gauss_newton_recovers_known_coefficients():
    rng = np.random.default_rng(5)
    shocks = rng.normal(size=20_000)
    rain = rng.normal(size=20_000)
    values = np.zeros(20_000)
    for t in range(2, len(values)):
        values[t] = (
            0.6 * values[t - 1]
            - 2 * rain[t]
            + shocks[t]
            + 0.4 * shocks[t - 1]
            - 0.3 * shocks[t - 2]
        )
    fit = refine(
        values[1:], np.array([values[:-1], rain[1:]]), np.zeros(2), np.zeros(2)
    )
    np.testing.assert_allclose(
        [*fit.weights, *fit.ma, fit.mse], [0.6, -2, 0.4, -0.3, 1], atol=0.03
    )


def test_effect_of_past_residuals_decays_over_forecast_horizon():
    forecast = Outlook.of(
        np.array([9.0, 4.0]),
        np.array([0.5]),
        [7.0, 1.0, 2.0],
        [0.1, 0.2],
        np.array([0.0, 0.0, 1.0]),
    )
    assert_close(forecast.values, [2.4, 1.6, 1.8])
    assert_close(forecast.responses, [1, 0.6, 0.5])


def test_undifferenced_monthly_fits_include_first_year(spark):
    trips = np.random.default_rng(1).poisson(20, 41).tolist()
    df = spark.createDataFrame(
        [("as is", trips), ("changed", [*trips[:3], 400, *trips[4:]])],
        ["station", "trips"],
    )
    ar1_df = rank_orders(df, "trips", 12).where(
        "p = 1 AND d + q + seasonal_p + seasonal_d + seasonal_q = 0"
    )
    coefficients = dict(ar1_df.select("station", "ar").collect())
    assert coefficients["as is"] > 0.9 > 0.3 > coefficients["changed"]


def test_rejects_unconverged_fit(monkeypatch):
    monkeypatch.setattr(arma, "_MAX_ITERATIONS", 1)
    balances = np.random.default_rng(2).normal(size=2000).cumsum()
    with pytest.raises(np.linalg.LinAlgError, match="not converged"):
        refine(np.diff(balances), np.zeros((0, 1999)), np.zeros(0), np.array([-0.95]))
    assert len(best_fit(balances, 3).ma) == 0
