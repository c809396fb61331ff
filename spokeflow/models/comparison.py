"""Fit candidate models and rank them on a holdout set."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.statistics import error_metrics
from spokeflow.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK
from spokeflow.models.arma import Outlook
from spokeflow.models.baselines import (
    NAIVE_MODELS,
    with_fourier_forecast,
    with_naive_forecasts,
)
from spokeflow.models.order_search import best_fit
from spokeflow.models.per_station import map_stations
from spokeflow.models.smoothing import fit_series
from spokeflow.models.tbats import select_and_forecast
from spokeflow.session import spread_by

SMOOTHING_PARAMS = ("alpha", "beta", "gamma")
_MODEL_RESULT_SCHEMA = (
    "struct<model:string,forecasts:array<double>,alpha:double,beta:double,gamma:double>"
)


def _model_result_without_params(model: str) -> Column:
    return F.struct(
        F.lit(model), F.col(model), *(F.lit(None) for _ in SMOOTHING_PARAMS)
    ).cast(_MODEL_RESULT_SCHEMA)


def _score_and_rank_models(results_df: DataFrame, *output_cols: str) -> DataFrame:
    """Score each model's ``forecasts`` and select ``output_cols``. The first column determines ``best``."""
    param_cols = [name for name in output_cols if name in results_df.columns]
    hourly_pairs = F.inline(F.arrays_zip("actual", "forecasts")).alias(
        "actual", "forecast"
    )
    return (
        results_df.select("station", "model", *param_cols, hourly_pairs)
        .groupBy("station", "model", *param_cols)
        .agg(*error_metrics())
        .select("station", "model", "n_hours", *output_cols)
        .withColumn(
            "best",
            F.row_number().over(
                Window.partitionBy("station").orderBy(output_cols[0], "model")
            )
            == 1,
        )
    )


def leaderboard(holdout: DataFrame, n_train: int, horizon: int) -> DataFrame:
    """Score six models fitted on ``train`` against ``actual``; ``best`` flags each station's lowest MSE."""

    def fit_smoothing_models(train: np.ndarray) -> dict:
        daily = fit_series(train, HOURS_PER_DAY, trend=True)
        weekly = fit_series(train, HOURS_PER_WEEK, trend=False)
        return {
            "daily": {
                **daily._asdict(),
                "model": "trend_smoothing",
                "forecasts": daily.ahead(horizon),
            },
            "weekly": {
                **weekly._asdict(),
                "model": "weekly_smoothing",
                "forecasts": weekly.ahead(horizon),
            },
        }

    baselines_df = with_fourier_forecast(
        with_naive_forecasts(holdout, horizon), n_train, horizon
    )
    model_results = F.array(
        "daily",
        "weekly",
        *map(_model_result_without_params, (*NAIVE_MODELS, "fourier")),
    )
    fitted_df = map_stations(
        baselines_df,
        fit_smoothing_models,
        ["train"],
        f"daily {_MODEL_RESULT_SCHEMA}, weekly {_MODEL_RESULT_SCHEMA}",
    )
    return _score_and_rank_models(
        fitted_df.select("station", "actual", F.inline(model_results)),
        "mse",
        "mae",
        "rmse",
        *SMOOTHING_PARAMS,
    )


def compare_auto_models(holdout: DataFrame, horizon: int, max_order: int) -> DataFrame:
    """Score auto-ARIMA, TBATS and daily exponential smoothing; ``best`` flags each station's lowest MAE."""

    def fit_trend_smoothing(train: np.ndarray) -> dict:
        daily = fit_series(train, HOURS_PER_DAY, trend=True)
        return {"forecasts": daily.ahead(horizon), **daily._asdict()}

    def fit_auto_arima(train: np.ndarray) -> dict:
        arima = best_fit(train, max_order)
        diff_forecast = Outlook.of(
            np.diff(train), arima.weights, arima.residuals, arima.ma, np.zeros(horizon)
        )
        return {
            "forecasts": diff_forecast.integrated(train[-1:]).values,
            "ar": arima.weights,
            "ma": arima.ma,
        }

    def fit_tbats(train: np.ndarray) -> dict:
        return {
            "forecasts": select_and_forecast(train, HOURS_PER_DAY, horizon)["forecast"]
        }

    fit_functions = {
        "trend_smoothing": fit_trend_smoothing,
        "auto_arima": fit_auto_arima,
        "tbats": fit_tbats,
    }

    def fit_model(model: str, train: np.ndarray) -> dict:
        return {"entry": {"model": model, **fit_functions[model](train)}}

    result_schema = (
        f"{_MODEL_RESULT_SCHEMA.removesuffix('>')},ar:array<double>,ma:array<double>>"
    )
    candidates_df = spread_by(
        holdout.withColumn("model", F.explode(F.lit(list(fit_functions)))),
        "station",
        "model",
    )
    fitted_df = map_stations(
        candidates_df, fit_model, ["model", "train"], f"entry {result_schema}"
    )
    return _score_and_rank_models(
        fitted_df.select("station", "actual", "entry.*"),
        "mae",
        "mse",
        "rmse",
        *SMOOTHING_PARAMS,
        "ar",
        "ma",
    )
