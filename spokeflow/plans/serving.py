"""Model serving jobs: forecasting, evaluation and rider recommendations.

Models come from the ``model_files`` listing by default. If ``model_dir`` is set, they are loaded from that
directory, as saved by ``deploy_weekly_smoothing`` or, for the ARIMAX forecast, by ``train_station_arimax``.
"""

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    timestamp_ntz_literal,
)
from spokeflow.models import arima, smoothing
from spokeflow.operators import forecasts, planning
from spokeflow.operators.broadcasts import broadcast_hourly_matrix
from spokeflow.operators.encoding import COVARIATES
from spokeflow.operators.neighbours import nearest_neighbours
from spokeflow.operators.series import explode_hourly_arrays
from spokeflow.periods import HISTORY, HOUR, TEST, Period
from spokeflow.plans.autoregression import ARIMAX, train_and_save_arimax
from spokeflow.plans.features import covariates_with_future
from spokeflow.plans.forecasting import WEEKLY_SMOOTHING
from spokeflow.plans.series import balance_series
from spokeflow.plans.stations import NEIGHBOUR_COUNT, current_stations
from spokeflow.plans.trips import route_durations
from spokeflow.session import run_concurrently, spread_by
from spokeflow.sources.exports import TextTable
from spokeflow.sources.inputs import load
from spokeflow.sources.model_store import (
    ModelStore,
    is_valid_model,
    get_latest_model_files,
)
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import output_root

# Maximum reliable forecast horizon of a saved model, in hours (166 days).
HORIZON = 3984


def _load_latest_models(
    spark: SparkSession, data_dir: str, model_dir: str | None, station: str | None
) -> DataFrame:
    if model_dir is None:
        return get_latest_model_files(load(spark, data_dir, "model_files"), station)
    store = ModelStore(spark, model_dir)
    latest_df = store.newest(WEEKLY_SMOOTHING, smoothing.STATE_SCHEMA, station)
    return latest_df.withColumn("file_path", F.lit(store.models.path))


def _load_valid_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    station: str | None = None,
) -> DataFrame:
    """Load each station's latest model. If it is invalid, skip the station rather than serve a stale model."""
    return _load_latest_models(spark, data_dir, model_dir, station).filter(
        is_valid_model()
    )


def _resolve_requests(
    spark: SparkSession, data_dir: str, requests: DataFrame | None
) -> DataFrame:
    return load(spark, data_dir, "trip_requests") if requests is None else requests


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest model file and version count."""
    return get_latest_model_files(
        load(spark, data_dir, "model_files").select("file_path", "updated_at")
    )


def predict_station_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    station: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each station's hourly net balance from its latest saved model."""
    forecast_df = forecasts.explode_forecasts(
        _load_valid_models(spark, data_dir, model_dir, station), horizon
    )
    return forecast_df.select("station", "step", "startdate", "forecast")


def predict_future_arimax(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    station: str | None = None,
    ar_order: int = 3,
    model_dir: str | None = None,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast beyond the history using each station's ARIMAX model and future weather and event covariates.

    Without ``model_dir``, the models are trained and saved first. Future covariates are read from the
    ``prepare_future_covariates`` export under ``output_dir``, which is built from ``csv_dir`` or the input table
    if missing. ``bikes`` and ``free_docks`` are populated for the week after a station's last poll.
    """
    root = output_root(spark, output_dir)
    forecast_period = Period(HISTORY.last + HOUR, HISTORY.last + horizon * HOUR)
    # The one-week stock projection may extend beyond a short forecast horizon.
    covariate_period = Period(
        HISTORY.first, HISTORY.last + max(horizon, HORIZON) * HOUR
    )
    store = ModelStore(spark, model_dir or root)

    def prepare_covariates_and_models() -> Broadcast:
        covariates_bc = broadcast_hourly_matrix(
            covariates_with_future(spark, data_dir, covariate_period, csv_dir, root),
            COVARIATES,
            covariate_period,
        )
        if not model_dir:
            train_series = balance_series(spark, data_dir, HISTORY, station).before(
                TEST.first
            )
            train_and_save_arimax(train_series, covariates_bc, ar_order, store)
        return covariates_bc

    covariates, stations_df = run_concurrently(
        spark,
        prepare_covariates_and_models,
        lambda: materialize(current_stations(spark, data_dir)),
    )
    models_df = store.newest(ARIMAX, arima.STATE_SCHEMA, station).filter(
        F.col("trained_to") < timestamp_ntz_literal(forecast_period.first)
    )
    states_df = arima.forecast_arimax(
        spread_by(models_df), covariates, covariate_period
    )
    states_df = states_df.withColumns(
        {"base_level": F.lit(0.0), "season": F.col("forecast")}
    )
    stock_df = planning.with_projected_stock(
        states_df, stations_df, HOURS_PER_WEEK, F.size("season")
    )
    forecast_df = explode_hourly_arrays(
        stock_df.withColumn(
            "forecast",
            F.slice("season", -forecast_period.position("trained_to"), horizon),
        ),
        forecast_period,
        "forecast",
    )
    return forecast_df.withColumn(
        "bikes", F.get("stocks", epoch_hour("startdate") - F.col("now") - 1)
    ).selectExpr(
        "station",
        "startdate",
        "forecast",
        "bikes",
        "docks - bikes AS free_docks",
        "ar",
        "ma",
        "beta",
    )


def export_forecast_json(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    station: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each station's forecast as one JSON line to ``forecast_documents`` and return an export summary."""
    documents_df = forecasts.build_forecast_documents(
        _load_valid_models(spark, data_dir, model_dir, station), horizon
    )
    exported_df = TextTable(
        spark, f"{output_root(spark, output_dir)}/forecast_documents"
    ).replace(documents_df)
    return forecasts.summarise_documents(exported_df.toDF("document"))


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    station: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each station's latest saved model on balances after its training period and log the error metrics."""
    models_df = _load_latest_models(spark, data_dir, model_dir, station)
    scores_df = materialize(
        forecasts.score_states(
            balance_series(spark, data_dir, period, station), models_df, HORIZON
        )
    )
    store = ModelStore(spark, output_root(spark, output_dir))
    store.log(scores_df, "evaluation", ["file_path"], ["n_hours", "mae", "rmse"])
    return scores_df.drop("mse")


def forecast_chart_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    station: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return chart data per station: actual balances for the last training week and the first day of forecasts."""
    series = balance_series(spark, data_dir, period, station)
    return forecasts.build_chart_data(
        series,
        _load_valid_models(spark, data_dir, model_dir, station),
        HOURS_PER_WEEK,
        HOURS_PER_DAY,
    )


def predicted_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = HOURS_PER_WEEK,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each station's hourly bike and free dock counts from its current stock."""
    models_df = _load_valid_models(spark, data_dir, model_dir)
    return planning.project_stock(
        current_stations(spark, data_dir), models_df, hours, HORIZON
    )


def plan_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Enrich trip requests with bikes at the origin, docks at the destination, trip duration and weather.

    ``requests`` overrides the ``trip_requests`` input table. Unknown values are null.
    """
    durations_df, availability_df = run_concurrently(
        spark,
        lambda: materialize(route_durations(spark, data_dir)),
        lambda: materialize(
            predicted_availability(spark, data_dir, model_dir=model_dir)
        ),
    )
    scheduled_df = planning.schedule_requests(
        _resolve_requests(spark, data_dir, requests), durations_df, availability_df
    )
    return planning.with_weather_and_feasibility(
        scheduled_df, load(spark, data_dir, "future_covariates")
    )


def alternative_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | None = None,
    neighbours: int = NEIGHBOUR_COUNT,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend a nearby station when a rider's origin is predicted to be empty or their destination full."""

    def compute_neighbours_and_availability() -> list[DataFrame]:
        stations_df = materialize(current_stations(spark, data_dir))
        models_df = _load_valid_models(spark, data_dir, model_dir)
        return run_concurrently(
            spark,
            lambda: materialize(nearest_neighbours(stations_df, neighbours)),
            lambda: materialize(
                planning.project_stock(stations_df, models_df, HOURS_PER_WEEK, HORIZON)
            ),
        )

    durations_df, (neighbours_df, availability_df) = run_concurrently(
        spark,
        lambda: materialize(route_durations(spark, data_dir)),
        compute_neighbours_and_availability,
    )
    scheduled_df = planning.schedule_requests(
        _resolve_requests(spark, data_dir, requests), durations_df, availability_df
    )
    return planning.find_alternative_stations(
        scheduled_df, neighbours_df, availability_df
    )
