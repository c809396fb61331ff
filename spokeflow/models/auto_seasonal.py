"""Per-station seasonal ARIMA order selection, for hourly balances with covariates and for monthly totals."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.models.arima import difference_covariates
from spokeflow.models.arma import INTERVAL_SCHEMA
from spokeflow.models.per_station import map_stations
from spokeflow.models.seasonal_search import TERMS_SCHEMA, SeasonalSeries, Weights
from spokeflow.models.unit_root import needs_differencing

_HOURLY_CANDIDATE_SCHEMA = (
    f"struct<{TERMS_SCHEMA}, beta array<double>, mse double, aic double, rmse double>"
)

# The initial weights nearly cancel the differencing of a stationary series, without and with a seasonal difference.
_NEAR_UNIT_ROOT_MA = np.array([-0.99])
_HOURLY_INITIAL_WEIGHTS = Weights(ma=_NEAR_UNIT_ROOT_MA), Weights(
    ma=_NEAR_UNIT_ROOT_MA, sar=np.ones(1), sma=_NEAR_UNIT_ROOT_MA
)

_MAX_DIFFERENCING_ORDER = 2
_TEST_LAGS = 3
_PERFECT_MONTHLY_MSE = 1e-12


def search_hourly_models(
    holdout: DataFrame,
    covariates: Broadcast,
    seasonal_period: int,
    max_order: int,
    max_seasonal_order: int,
) -> DataFrame:
    """Return every candidate model fitted on each station's ``train``, ranked by ``place`` starting at 0.

    Only the best model is evaluated against ``actual``.
    """

    def search_station(
        covariate_diffs: np.ndarray, train: np.ndarray, actual: np.ndarray
    ) -> dict:
        train_covariates, future_covariates = np.hsplit(
            covariate_diffs, [len(train) - 1]
        )
        series = SeasonalSeries(np.diff(train), train_covariates, seasonal_period)
        initial_fits = [
            fit
            for initial_weights in _HOURLY_INITIAL_WEIGHTS
            for fit in series.linear_fits(initial_weights, max_order)
        ]
        candidates = series.search(
            initial_fits, (max_order, max_order, max_seasonal_order, max_seasonal_order)
        )
        candidate_rows = [
            {**fit.weights._asdict(), "mse": fit.mse, "aic": series.aic(fit)}
            for fit in candidates
        ]
        forecast = (
            series.outlook(candidates[0], future_covariates)
            .integrated(train[-1:])
            .values
        )
        candidate_rows[0]["rmse"] = np.sqrt(np.mean((actual - forecast) ** 2))
        return {"tried": candidate_rows}

    candidates_df = map_stations(
        holdout,
        search_station,
        ["train", "actual"],
        f"tried array<{_HOURLY_CANDIDATE_SCHEMA}>",
        setup=lambda: difference_covariates(covariates.value),
    )
    return candidates_df.select(
        "station", F.posexplode("tried").alias("place", "fit")
    ).select("station", "place", "fit.*")


def forecast_monthly(
    df: DataFrame,
    column: str,
    seasonal_period: int,
    horizon: int,
    max_orders: tuple[int, int],
) -> DataFrame:
    """Forecast each array in ``column`` using its best model with one seasonal difference.

    Up to two non-seasonal differences (``d``) are applied, as determined by a unit-root test. When ``d`` is 0, the
    model includes an ``intercept``. ``max_orders`` holds the maximum non-seasonal and seasonal orders.
    """

    def forecast_station(values: np.ndarray) -> dict:
        diff_stages = [values[seasonal_period:] - values[:-seasonal_period]]
        while len(diff_stages) <= _MAX_DIFFERENCING_ORDER and needs_differencing(
            diff_stages[-1], _TEST_LAGS
        ):
            diff_stages.append(np.diff(diff_stages[-1]))
        *earlier_stages, differenced = diff_stages
        constant = np.ones((0 if earlier_stages else 1, len(differenced) + horizon))
        series = SeasonalSeries(
            differenced, constant[:, horizon:], seasonal_period, _PERFECT_MONTHLY_MSE
        )
        max_order, max_seasonal_order = max_orders
        best_fit = series.search(
            series.linear_fits(Weights(), max_order),
            (max_order, max_order, max_seasonal_order, max_seasonal_order),
        )[0]
        forecast = series.outlook(best_fit, constant[:, :horizon])
        for last_values in [
            *(stage[-1:] for stage in reversed(earlier_stages)),
            values[-seasonal_period:],
        ]:
            forecast = forecast.integrated(last_values)
        fit_summary = {
            "d": len(earlier_stages),
            "intercept": best_fit.weights.beta.sum(),
            "mse": best_fit.mse,
            "aic": series.aic(best_fit),
        }
        return {
            **forecast.with_intervals(best_fit.mse),
            **best_fit.weights._asdict(),
            **fit_summary,
        }

    schema = f"{INTERVAL_SCHEMA}, d int, intercept double, {TERMS_SCHEMA}, mse double, aic double"
    return map_stations(df, forecast_station, [column], schema)
