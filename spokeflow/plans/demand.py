"""Jobs for city-wide hourly demand: features, daily and weekly profiles and model training."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.statistics import Z_95, error_metrics
from spokeflow.functions.times import date_parts, hour_window_start
from spokeflow.models.demand import WINDOW_COLUMNS, DemandModel, extract_model_inputs
from spokeflow.operators.ordering import add_row_index
from spokeflow.operators.scaling import Scaler, robust_scaler, train_test_label
from spokeflow.operators.windows import with_preceding_rows
from spokeflow.periods import HISTORY
from spokeflow.plans.features import fit_and_encode
from spokeflow.plans.trips import load_completed_trip_counts
from spokeflow.sources.feeds import WEATHER
from spokeflow.sources.model_store import ModelStore
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import output_root

WINDOW_ROWS = 24
TRAIN_PERCENT = 90
# The model store is keyed by station. Station keys are lowercase, so this key cannot collide with one.
CITYWIDE_KEY = "CITY"


def city_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour and join the weather and calendar features. Hours without trips are omitted."""
    _, encoded = fit_and_encode(spark, data_dir, HISTORY)
    return (
        load_completed_trip_counts(spark, data_dir, None)
        .withColumn("startdate", hour_window_start("startdate"))
        .groupBy("startdate")
        .agg(F.count("*").alias("nooftrips"))
        .join(
            encoded.select("startdate", *WEATHER, "strike", "school_holidays"),
            "startdate",
            "left",
        )
        .withColumns(date_parts("startdate"))
        .select("startdate", "nooftrips", *WINDOW_COLUMNS)
    )


def demand_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly demand with 95% confidence intervals by hour (school term vs. holiday) and by weekday."""
    hour_profile_expr = (
        "CASE school_holidays WHEN 0 THEN 'hour_term' WHEN 1 THEN 'hour_holiday' END"
    )
    mean = F.avg("nooftrips")
    margin = Z_95 * F.stddev_samp("nooftrips") / F.sqrt(F.count("*"))
    return (
        city_demand_features(spark, data_dir)
        .selectExpr(
            "nooftrips",
            f"stack(2, {hour_profile_expr}, hour, 'weekday', weekday) AS (profile, slot)",
        )
        .filter("profile IS NOT NULL")
        .groupBy("profile", "slot")
        .agg(
            F.count("*").alias("n_hours"),
            mean.alias("mean_trips"),
            (mean - margin).alias("lower_bound"),
            (mean + margin).alias("upper_bound"),
        )
    )


def _build_windows(
    spark: SparkSession, data_dir: str, length: int
) -> tuple[DataFrame, Scaler]:
    hourly_demand, n_rows = add_row_index(
        city_demand_features(spark, data_dir), "startdate", "position"
    )
    hourly_demand = hourly_demand.withColumn(
        "split", train_test_label(F.col("position"), n_rows, TRAIN_PERCENT)
    )
    center, scale = (
        hourly_demand.filter("split = 'train'").agg(*robust_scaler("nooftrips")).first()
    )
    scaler = Scaler(center or 0.0, scale or 1.0)
    windows = (
        with_preceding_rows(hourly_demand, WINDOW_COLUMNS, length, "features")
        .selectExpr("startdate", "split", "features", "nooftrips AS target")
        .withColumn("target_scaled", scaler.scale("target"))
    )
    return windows, scaler


def demand_windows(
    spark: SparkSession, data_dir: str, *, length: int = WINDOW_ROWS
) -> DataFrame:
    """Pair each hour's robust-scaled trip count with a lookback window of feature rows for a sequence model."""
    windows, _ = _build_windows(spark, data_dir, length)
    return windows


def city_demand_model(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the demand model on the training split, log error metrics and return predictions for all windows."""
    store = ModelStore(spark, output_root(spark, output_dir))
    windows, scaler = _build_windows(spark, data_dir, length)
    inputs = materialize(extract_model_inputs(windows))
    model = DemandModel.fit(inputs.filter("split = 'train'"))
    state = {"station": CITYWIDE_KEY, **model._asdict(), **scaler._asdict()}
    store.save(
        spark.createDataFrame(pa.Table.from_pylist([state])),
        "city_demand",
        trained_to=None,
    )

    prediction_col = F.greatest(scaler.unscale(model.output()), F.lit(0.0))
    predictions = inputs.select(
        "startdate", "split", "target", prediction_col.alias("prediction")
    )
    metrics = (
        predictions.withColumnsRenamed({"target": "actual", "prediction": "forecast"})
        .groupBy(F.lit(CITYWIDE_KEY).alias("station"), "split")
        .agg(*error_metrics())
    )
    store.log(metrics, "city_demand", ["split"], ["n_hours", "mae", "rmse"])
    return predictions
