"""Stepwise ARIMA(p, 1, q) order selection by AIC, based on Hyndman and Khandakar (2008)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.models.arma import Fit, refine
from spokeflow.models.per_station import map_stations
from spokeflow.models.regression import lag_matrix, least_squares
from spokeflow.operators.series import StationSeries

_CANDIDATE_SCHEMA = "struct<p:int,q:int,ar:array<double>,ma:array<double>,n_obs:bigint,mse:double,aic:double>"
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 0), (0, -1), (1, 1), (-1, -1))
_INITIAL_MA = -0.95


def _stepwise_search(balances: np.ndarray, max_order: int) -> list[Fit]:
    """Fit every pure AR model, then greedily search neighbouring orders from (1, 1). Failed fits are excluded."""
    lagged_diffs = np.ascontiguousarray(lag_matrix(np.diff(balances), max_order))
    target, lags = lagged_diffs[0], lagged_diffs[1:]
    gram, moments = lags @ lags.T, lags @ target
    fits_by_order: dict[tuple[int, int], Fit | None] = {
        (p, 0): Fit.at(
            target, lags[:p], least_squares(gram[:p, :p], moments[:p]), np.zeros(0)
        )
        for p in range(max_order + 1)
    }

    def try_fit(p: int, q: int, ar: np.ndarray, ma: np.ndarray) -> Fit | None:
        try:
            fit = refine(
                target, lags[:p], np.append(ar, 0.0)[:p], np.append(ma, 0.0)[:q]
            )
        except np.linalg.LinAlgError:
            fit = None
        fits_by_order[p, q] = fit if fit and np.isfinite(fit.mse) else None
        return fits_by_order[p, q]

    def find_better_neighbour(current: Fit) -> Fit | None:
        for p_offset, q_offset in _NEIGHBOUR_OFFSETS:
            order = len(current.weights) + p_offset, len(current.ma) + q_offset
            if (
                order not in fits_by_order
                and min(order) >= 0
                and max(order) <= max_order
            ):
                fit = try_fit(*order, current.weights, current.ma)
                if fit and fit.aic < current.aic:
                    return fit
        return None

    best = try_fit(1, 1, np.zeros(1), np.array([_INITIAL_MA]))
    while best:
        best = find_better_neighbour(best)
    return [fit for fit in fits_by_order.values() if fit]


def best_fit(balances: np.ndarray, max_order: int) -> Fit:
    """Return the best fit for a single series, using the same ranking as :func:`select_best_orders`."""
    return min(
        _stepwise_search(balances, max_order),
        key=lambda fit: (fit.aic, len(fit.weights) + len(fit.ma), len(fit.ma)),
    )


def fit_candidate_orders(series: StationSeries, max_order: int) -> DataFrame:
    """Return one row per station and candidate with its coefficients, ``mse`` and ``aic`` (null for a perfect fit)."""

    def to_record(fit: Fit) -> dict:
        params = {
            "p": len(fit.weights),
            "q": len(fit.ma),
            "ar": fit.weights,
            "ma": fit.ma,
        }
        return {
            **params,
            "n_obs": len(fit.residuals),
            "mse": fit.mse,
            "aic": fit.aic if fit.mse else None,
        }

    def search(balances: np.ndarray) -> dict:
        return {
            "tried": [to_record(fit) for fit in _stepwise_search(balances, max_order)]
        }

    fitted_df = map_stations(
        series.frame, search, ["balances"], f"tried array<{_CANDIDATE_SCHEMA}>"
    )
    return fitted_df.select("station", F.inline("tried"))


def select_best_orders(candidates_df: DataFrame) -> DataFrame:
    """Select the lowest-AIC candidate for each station. Nulls rank first and ties go to the smaller model."""
    best = F.min_by(F.struct("*"), F.expr("struct(aic IS NOT NULL, aic, p + q, q)"))
    return candidates_df.groupBy("station").agg(best.alias("best")).select("best.*")
