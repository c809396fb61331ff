"""Jobs that fit a forecasting model for every station.

Jobs that take a ``holdout`` period forecast it after training on the preceding hours of ``period``.
Pass ``station`` to restrict a job to a single station key.
"""

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    date_parts,
    timestamp_ntz_literal,
)
from spokeflow.models import baselines, comparison, neural, smoothing, tbats
from spokeflow.operators.broadcasts import broadcast_hourly_matrix
from spokeflow.operators.encoding import FEATURES
from spokeflow.operators.forecasts import explode_forecasts
from spokeflow.operators.series import explode_hourly_arrays
from spokeflow.periods import HISTORY, VALIDATION, Period
from spokeflow.plans.features import covariate_series
from spokeflow.plans.series import balance_series
from spokeflow.session import run_concurrently
from spokeflow.sources.model_store import ModelStore
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import output_root

WEEKLY_SMOOTHING = "weekly_smoothing"


def naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
) -> DataFrame:
    """Compute three baseline forecasts: last value, daily seasonal naive, and seasonal naive minus the last value."""
    split = balance_series(spark, data_dir, period, station).holdout(holdout)
    forecasts = baselines.with_naive_forecasts(split, holdout.n_hours)
    return explode_hourly_arrays(
        forecasts.drop("train"), holdout, "actual", *baselines.NAIVE_MODELS
    )


def fourier_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
    order: int = 1,
) -> DataFrame:
    """Forecast using a linear trend plus ``order`` daily harmonics."""
    split = balance_series(spark, data_dir, period, station).holdout(holdout)
    forecasts = baselines.with_fourier_forecast(
        split, period.index_of(holdout.first), holdout.n_hours, order
    )
    return explode_hourly_arrays(
        forecasts.drop("train"), holdout, "actual", "fourier"
    ).withColumnRenamed("fourier", "forecast")


def trend_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
) -> DataFrame:
    """Forecast using exponential smoothing with trend and daily seasonality."""
    train = balance_series(spark, data_dir, period, station).before(holdout.first)
    states = smoothing.fit_smoothing(train, HOURS_PER_DAY, trend=True).withColumn(
        "trained_to", timestamp_ntz_literal(train.period.last)
    )
    return explode_forecasts(states, holdout.n_hours).selectExpr(
        "station",
        "startdate",
        "forecast + step * trend AS forecast",
        "alpha",
        "beta",
        "gamma",
        "mse",
    )


def deploy_weekly_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    station: str | None = None,
    horizon: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit exponential smoothing models with weekly seasonality, save them and forecast from the saved state."""
    store = ModelStore(spark, output_root(spark, output_dir))
    fitted_models = smoothing.fit_smoothing(
        balance_series(spark, data_dir, period, station), HOURS_PER_WEEK
    )
    fitted_at = store.save(fitted_models, WEEKLY_SMOOTHING, period.last)
    states = store.newest(WEEKLY_SMOOTHING, smoothing.STATE_SCHEMA, fitted_at=fitted_at)
    return explode_forecasts(states, horizon).select(
        "station", "startdate", "forecast", "alpha", "gamma", "mse"
    )


def tbats_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
) -> DataFrame:
    """Forecast using TBATS with daily seasonality; each row includes the selected model components."""
    split = balance_series(spark, data_dir, period, station).holdout(holdout)
    forecasts = explode_hourly_arrays(
        tbats.forecast_tbats(split, HOURS_PER_DAY, holdout.n_hours),
        holdout,
        "actual",
        "forecast",
    )
    return forecasts.select(
        "station", "startdate", "actual", "forecast", *tbats.COMPONENTS
    )


def neural_station_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
    max_epochs: int = neural.TrainingConfig.max_epochs,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a neural network per station on the 23 hourly features, then save and forecast from its best checkpoint."""
    store = ModelStore(spark, output_root(spark, output_dir))

    def broadcast_features() -> Broadcast:
        hourly = covariate_series(spark, data_dir, period=period).withColumns(
            date_parts("startdate")
        )
        return broadcast_hourly_matrix(
            hourly, FEATURES, Period(period.first, holdout.last)
        )

    series, features = run_concurrently(
        spark,
        lambda: balance_series(spark, data_dir, period, station, reused=True),
        broadcast_features,
    )
    train = series.before(holdout.first)
    networks = neural.train_networks(
        train, features, neural.TrainingConfig(max_epochs=max_epochs)
    )
    store.save(networks, "neural", train.period.last)

    checkpoints = store.newest("neural", neural.STATE_SCHEMA, station)
    forecast_inputs = (
        series.holdout(holdout)
        .drop("train")
        .join(checkpoints.hint("shuffle_hash"), "station")
    )
    forecasts = explode_hourly_arrays(
        neural.forecast_networks(forecast_inputs, features, train.period),
        holdout,
        "actual",
        "forecast",
    )
    return forecasts.select(
        "station", "startdate", "actual", "forecast", "best_epoch", "holdout_mse"
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    station: str | None = None,
    start_percent: int = 60,
    horizon: int = 3,
) -> DataFrame:
    """Run a rolling-origin backtest of short-horizon baselines, starting at ``start_percent`` of each series."""
    return baselines.backtest(
        balance_series(spark, data_dir, period, station), start_percent, horizon
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the candidate models, score them on the holdout period, flag the best per station and log the run."""
    split = balance_series(spark, data_dir, period, station).holdout(holdout)
    leaderboard = materialize(
        comparison.leaderboard(split, period.index_of(holdout.first), holdout.n_hours)
    )
    store = ModelStore(spark, output_root(spark, output_dir))
    store.log(
        leaderboard,
        F.col("model"),
        comparison.SMOOTHING_PARAMS,
        ["n_hours", "mse", "mae", "rmse"],
    )
    return leaderboard


def auto_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    holdout: Period = VALIDATION,
    station: str | None = None,
    max_order: int = 7,
) -> DataFrame:
    """Compare each station's auto-selected TBATS and ARIMA models with exponential smoothing by mean absolute error."""
    split = balance_series(spark, data_dir, period, station).holdout(holdout)
    return comparison.compare_auto_models(split, holdout.n_hours, max_order)
