"""Reports on stations and their locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import hour_of_day
from spokeflow.operators.neighbours import nearest_neighbours
from spokeflow.operators.stations import (
    classify_name_roles,
    get_latest_stations,
    with_area,
    with_zone,
)
from spokeflow.periods import Period
from spokeflow.plans.trips import load_completed_trip_counts
from spokeflow.session import repartition_small_scan
from spokeflow.sources.inputs import load
from spokeflow.sources.scratch import materialize
from spokeflow.sources.station_feed import parse_readings

NEIGHBOUR_COUNT = 5
_SATURDAY = 5


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-parse all polls into one row per station and poll, with bike counts by type and dock counts."""
    return parse_readings(
        repartition_small_scan(load(spark, data_dir, "station_polls"))
    )


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's location, bike counts by type and dock counts from its latest reading."""
    return get_latest_stations(load(spark, data_dir, "station_polls"))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current station to a city zone."""
    return with_zone(current_stations(spark, data_dir))


def station_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the area of each station name in the trip history, defaulting to "7" if it is not in the feed."""
    names_df = classify_name_roles(load(spark, data_dir, "rentals")).select(
        "station_name"
    )
    return with_area(names_df, current_stations(spark, data_dir))


def nearest_stations(
    spark: SparkSession, data_dir: str, *, neighbours: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Find each station's nearest neighbours."""
    return nearest_neighbours(
        materialize(current_stations(spark, data_dir)), neighbours
    )


def area_flows(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count trips between city areas by hour of day, separately for weekdays and weekends."""
    stations_df = materialize(current_stations(spark, data_dir))
    return (
        load_completed_trip_counts(spark, data_dir, period)
        .withColumns(
            {
                "weekend": F.weekday("startdate") >= _SATURDAY,
                "hour_of_day": hour_of_day("startdate"),
            }
        )
        .groupBy("startstation", "endstation", "weekend", "hour_of_day")
        .count()
        .transform(with_area, stations_df, "startstation", "start_area")
        .transform(with_area, stations_df, "endstation", "end_area")
        .groupBy("start_area", "end_area", "weekend", "hour_of_day")
        .agg(F.sum("count").alias("trips"))
    )
