"""ARIMA models of the hourly balance, with first-order differencing and covariates.

Each model regresses the differenced balance on its own lags and on the differenced covariates. The
covariates are a broadcast matrix with one row per hour.
"""

from collections.abc import Callable, Sequence
from math import erfc, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.statistics import Z_95
from spokeflow.models.arma import (
    INTERVAL_COLUMNS,
    INTERVAL_SCHEMA,
    Outlook,
    refine,
    compute_jacobian,
)
from spokeflow.models.filters import invert_moving_average
from spokeflow.models.per_station import map_stations
from spokeflow.models.regression import lag_matrix, least_squares
from spokeflow.operators.series import StationSeries
from spokeflow.periods import Period

STATE_SCHEMA = (
    "ar array<double>, ma double, beta array<double>, n_hours bigint, mse double, "
    "recent array<double>, last_residual double"
)

# Over-differencing an already stationary balance pushes the optimal MA coefficient towards -1.
_MA_GRID = (-1.0, -0.9997, -0.998, -0.98, -0.9, -0.7, -0.5, 0.0, 0.5, 0.9)
_MIN_IMPROVEMENT = 1e-4

# A term is collinear, and has no standard error, if the others explain all but this fraction of its effect.
_COLLINEARITY_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-11
_COEFFICIENT_SCHEMA = "struct<term string, estimate double, std_error double, z_score double, p_value double>"


def difference_covariates(covariates: np.ndarray) -> np.ndarray:
    """Return the hourly first differences, with one row per covariate."""
    return np.ascontiguousarray(np.diff(covariates, axis=0).T)


class _SharedRegressors(NamedTuple):
    """Regressors shared by all stations, with their precomputed Gram matrix."""

    rows: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_SharedRegressors":
        rows = np.ascontiguousarray(rows)
        return cls(rows, rows @ rows.T)

    def solve(self, lagged_diffs: np.ndarray) -> tuple[np.ndarray, float]:
        """Regress the first row of ``lagged_diffs`` on its other rows and the shared regressors.

        Returns the coefficients and the residual sum of squares (RSS).
        """
        lag_gram = lagged_diffs @ lagged_diffs.T
        cross_gram = lagged_diffs @ self.rows.T
        moments = np.concatenate([lag_gram[0, 1:], cross_gram[0]])
        weights = least_squares(
            np.block(
                [[lag_gram[1:, 1:], cross_gram[1:]], [cross_gram[1:].T, self.gram]]
            ),
            moments,
        )
        return weights, lag_gram[0, 0] - weights @ moments


def _search_ma_coefficient(
    fit_given_ma: Callable[[float], tuple[np.ndarray, float]],
) -> tuple[float, np.ndarray]:
    """Return the best MA coefficient and its regression weights, using grid search and parabolic interpolation."""
    fits = {ma: fit_given_ma(ma) for ma in _MA_GRID}
    rss_values = [rss for _, rss in fits.values()]
    mid_index = np.clip(np.argmin(rss_values), 1, len(rss_values) - 2)
    bracket = np.array(_MA_GRID[mid_index - 1 : mid_index + 2])
    curvature, slope, intercept = np.polyfit(
        bracket - bracket[1], rss_values[mid_index - 1 : mid_index + 2], 2
    )
    # An off-grid value requires refiltering the covariates, so try the vertex only if it predicts a lower RSS.
    if curvature > 0 and intercept - slope**2 / (4 * curvature) < min(rss_values) * (
        1 - _MIN_IMPROVEMENT
    ):
        vertex = float(
            np.clip(bracket[1] - slope / (2 * curvature), bracket[0], bracket[2])
        )
        fits[vertex] = fit_given_ma(vertex)
    best_ma = min(fits, key=lambda ma: (fits[ma][1], abs(ma)))
    return best_ma, fits[best_ma][0]


def fit_arimax(
    series: StationSeries, covariates: Broadcast, ar_order: int
) -> DataFrame:
    """Fit ARIMA(``ar_order``, 1, 1) per station and return the ``STATE_SCHEMA`` columns.

    The model is linear for a fixed MA coefficient, so only that coefficient needs to be searched.
    """
    n_hours = series.period.n_hours

    def prefilter_covariates() -> dict[float, _SharedRegressors]:
        covariate_diffs = difference_covariates(covariates.value[ar_order:n_hours])
        return {
            ma: _SharedRegressors.of(invert_moving_average(covariate_diffs, [ma]))
            for ma in _MA_GRID
        }

    def fit_station(
        regressors_by_ma: dict[float, _SharedRegressors], balances: np.ndarray
    ) -> dict:
        lagged_diffs = lag_matrix(np.diff(balances), ar_order)
        covariate_diffs = regressors_by_ma[0.0].rows

        def fit_given_ma(ma: float) -> tuple[np.ndarray, float]:
            regressors = regressors_by_ma.get(ma) or _SharedRegressors.of(
                invert_moving_average(covariate_diffs, [ma])
            )
            return regressors.solve(invert_moving_average(lagged_diffs, [ma]))

        ma, weights = _search_ma_coefficient(fit_given_ma)
        ar, beta = np.split(weights, [ar_order])
        residuals = invert_moving_average(
            lagged_diffs[0] - ar @ lagged_diffs[1:] - beta @ covariate_diffs, [ma]
        )
        return {
            "ar": ar,
            "ma": ma,
            "beta": beta,
            "n_hours": len(residuals),
            "mse": np.mean(residuals**2),
            "recent": balances[-ar_order - 1 :],
            "last_residual": residuals[-1],
        }

    return map_stations(
        series.frame,
        fit_station,
        ["balances"],
        STATE_SCHEMA,
        setup=prefilter_covariates,
    )


def forecast_arimax(
    models: DataFrame, covariates: Broadcast, period: Period
) -> DataFrame:
    """Forecast with intervals from saved model state, from ``trained_to`` to the end of the covariates' ``period``.

    Models whose training ended outside that period, or in its last hour, are filtered out.
    """

    def forecast_station(
        last_hour: int,
        ar: np.ndarray,
        ma: float,
        beta: np.ndarray,
        mse: float,
        recent_balances: np.ndarray,
        last_residual: float,
    ) -> dict:
        covariate_effects = beta @ difference_covariates(covariates.value[last_hour:])
        forecast = Outlook.of(
            np.diff(recent_balances), ar, [last_residual], [ma], covariate_effects
        ).integrated(recent_balances[-1:])
        return {**forecast.with_intervals(mse), "ar": ar, "ma": ma, "beta": beta}

    indexed_df = models.withColumn("last_hour", period.position("trained_to"))
    return map_stations(
        indexed_df.filter(F.col("last_hour").between(0, period.n_hours - 2)),
        forecast_station,
        ["last_hour", "ar", "ma", "beta", "mse", "recent", "last_residual"],
        f"{INTERVAL_SCHEMA}, ar array<double>, ma double, beta array<double>",
    )


def _standard_errors(jacobian: np.ndarray, mse: float) -> list[float | None]:
    """Compute each term's standard error from the residuals of regressing its Jacobian row on the others."""
    norms = np.linalg.norm(jacobian, axis=1)
    # The R factor preserves the rows' inner products without squaring the condition number as a Gram matrix would.
    r_factor = np.linalg.qr(jacobian.T / np.where(norms > 0, norms, 1), mode="r")
    std_errors = []
    for i, column in enumerate(r_factor.T):
        other_columns = np.delete(r_factor, i, axis=1)
        unexplained_fraction = np.sum(
            (
                column
                - other_columns
                @ np.linalg.lstsq(other_columns, column, _ROUNDING_TOLERANCE)[0]
            )
            ** 2
        )
        std_errors.append(
            sqrt(mse / unexplained_fraction) / norms[i]
            if mse and unexplained_fraction > _COLLINEARITY_TOLERANCE
            else None
        )
    return std_errors


def coefficient_table(
    series: StationSeries,
    covariates: Broadcast,
    ar_order: int,
    covariate_names: Sequence[str],
) -> DataFrame:
    """Run :func:`fit_arimax` and return each ``term``'s estimate, standard error, significance and 95% interval."""
    terms = [*(f"ar{lag}" for lag in range(1, ar_order + 1)), *covariate_names, "ma1"]

    def summarise_fit(
        balances: np.ndarray, ar: np.ndarray, ma: float, beta: np.ndarray, mse: float
    ) -> dict:
        lagged_diffs = lag_matrix(np.diff(balances), ar_order)
        weights = np.append(ar, beta)
        regressors = np.vstack(
            [
                lagged_diffs[1:],
                difference_covariates(covariates.value[ar_order : len(balances)]),
            ]
        )
        residuals = invert_moving_average(lagged_diffs[0] - weights @ regressors, [ma])
        rows = [
            {"term": term, "estimate": estimate}
            for term, estimate in zip(terms, [*weights, ma])
        ]
        for row, std_error in zip(
            rows, _standard_errors(compute_jacobian(regressors, residuals, [ma]), mse)
        ):
            if std_error:
                z_score = row["estimate"] / std_error
                row.update(
                    std_error=std_error,
                    z_score=z_score,
                    p_value=erfc(abs(z_score) / sqrt(2)),
                )
        return {"terms": rows, "mse": mse}

    fits_df = fit_arimax(
        series.with_columns(history=F.col("balances")), covariates, ar_order
    )
    estimate = F.col("estimate")
    margin = Z_95 * F.col("std_error")
    return (
        map_stations(
            fits_df,
            summarise_fit,
            ["history", "ar", "ma", "beta", "mse"],
            f"terms array<{_COEFFICIENT_SCHEMA}>, mse double",
        )
        .select("station", F.inline("terms"), "mse")
        .withColumns(
            {"lower_bound": estimate - margin, "upper_bound": estimate + margin}
        )
        .selectExpr("* EXCEPT (mse)", "mse")
    )


def forecast_auto_arimax(
    holdout: DataFrame, covariates: Broadcast, max_order: int
) -> DataFrame:
    """Add the covariates to each station's selected ``ar`` and ``ma`` terms, refit on ``train`` and forecast.

    A station whose refit does not converge gets null forecasts.
    """

    def forecast_station(
        covariate_diffs: np.ndarray, train: np.ndarray, ar: np.ndarray, ma: np.ndarray
    ) -> dict:
        lagged_diffs = lag_matrix(np.diff(train), max_order)
        train_covariates = covariate_diffs[:, max_order : len(train) - 1]
        future_covariates = covariate_diffs[:, len(train) - 1 :]
        regressors = np.vstack([lagged_diffs[1 : len(ar) + 1], train_covariates])
        try:
            fit = refine(
                lagged_diffs[0],
                regressors,
                np.append(ar, np.zeros(len(train_covariates))),
                ma,
            )
        except np.linalg.LinAlgError:
            return dict.fromkeys(INTERVAL_COLUMNS, [None] * future_covariates.shape[1])
        ar, beta = np.split(fit.weights, [len(ar)])
        forecast = Outlook.of(
            np.diff(train), ar, fit.residuals, fit.ma, beta @ future_covariates
        )
        return forecast.integrated(train[-1:]).with_intervals(fit.mse)

    input_columns = ["train", "ar", "ma"]
    return map_stations(
        holdout,
        forecast_station,
        input_columns,
        INTERVAL_SCHEMA,
        setup=lambda: difference_covariates(covariates.value),
    )


def forecast_seasonal_arx(
    holdout: DataFrame, covariates: Broadcast, n_train: int, lags: Sequence[int]
) -> DataFrame:
    """Fit an ARX model (no MA term) with the given ``lags`` to differenced ``train`` and forecast with intervals."""
    max_lag = max(lags)

    def build_shared_regressors() -> _SharedRegressors:
        return _SharedRegressors.of(
            difference_covariates(covariates.value[max_lag:n_train])
        )

    def forecast_station(
        shared_regressors: _SharedRegressors, train: np.ndarray
    ) -> dict:
        lagged_diffs = lag_matrix(np.diff(train), max_lag)[[0, *lags]]
        lag_weights, beta = np.split(
            shared_regressors.solve(lagged_diffs)[0], [len(lags)]
        )
        residuals = (
            lagged_diffs[0]
            - lag_weights @ lagged_diffs[1:]
            - beta @ shared_regressors.rows
        )
        ar = np.zeros(max_lag)
        ar[np.array(lags) - 1] = lag_weights
        covariate_effects = beta @ difference_covariates(
            covariates.value[n_train - 1 :]
        )
        forecast = Outlook.of(np.diff(train), ar, residuals, [], covariate_effects)
        return forecast.integrated(train[-1:]).with_intervals(np.mean(residuals**2))

    return map_stations(
        holdout,
        forecast_station,
        ["train"],
        INTERVAL_SCHEMA,
        setup=build_shared_regressors,
    )
