"""Station attributes derived from the trip history and the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null
from spokeflow.functions.geography import zone_area, zone_name
from spokeflow.functions.names import station_key
from spokeflow.session import repartition_small_scan
from spokeflow.sources.scratch import materialize
from spokeflow.sources.station_feed import (
    parse_station_names,
    parse_readings,
    recency_sort_key,
)

UNKNOWN_AREA = "7"


def _explode_named_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips into one row per endpoint, dropping endpoints with a null station name."""
    return (
        trips.selectExpr("*", "explode(array(true, false)) AS starts")
        .selectExpr(
            "starts",
            "if(starts, start_station_id, end_station_id) AS station_id",
            "if(starts, start_station_name, end_station_name) AS station_name",
        )
        .filter(all_not_null("station_name"))
    )


def classify_name_roles(trips: DataFrame) -> DataFrame:
    """Classify each raw station name as "start_only", "end_only" or "both"."""
    role = (
        F.when(F.every("starts"), "start_only")
        .when(F.some("starts"), "both")
        .otherwise("end_only")
    )
    return (
        _explode_named_endpoints(trips)
        .groupBy("station_name")
        .agg(role.alias("station_role"))
    )


def count_names_by_id(trips: DataFrame) -> DataFrame:
    """Count each name's occurrences per station ID and trip side, ranking the most frequent name first."""
    rank_window = Window.partitionBy("starts", "station_id").orderBy(
        F.desc("n_rows"), "station_name"
    )
    return (
        _explode_named_endpoints(trips)
        .filter(all_not_null("station_id"))
        .groupBy("starts", "station_id", "station_name")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("place", F.row_number().over(rank_window))
        .selectExpr(
            "if(starts, 'start', 'end') AS side",
            "station_id",
            "station_name",
            "n_rows",
            "place",
        )
    )


def get_latest_readings(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest reading per ``key``. With partial aggregation, each task shuffles only its latest per key."""
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct("*"), recency_sort_key()).alias("newest"))
        .select("newest.*")
    )


def _latest_pages(polls: DataFrame) -> DataFrame:
    """Keep the feed pages that contain the latest occurrence of at least one station name."""
    latest_poll_id = F.max(F.struct("polled_at", "poll_id"))["poll_id"].alias("poll_id")
    poll_ids = (
        parse_station_names(repartition_small_scan(polls))
        .groupBy("station_name")
        .agg(latest_poll_id)
        .select("poll_id")
    )
    return polls.join(materialize(poll_ids), "poll_id", "left_semi")


def get_latest_stations(polls: DataFrame) -> DataFrame:
    """Return one row per station key, with all columns taken from its latest reading with a non-null name.

    All pages are scanned for station names, but only those containing a latest reading are fully parsed.
    """
    readings = parse_readings(_latest_pages(polls)).filter(all_not_null("station_name"))
    stock_cols = ("bikes", "empty_docks", "standard_bikes", "e_bikes", "docks")
    latest_readings = get_latest_readings(
        readings.withColumn("station", station_key("station_name")), "station"
    )
    return latest_readings.select(
        "station", "station_name", "s_id", "polled_at", "lat", "lon", *stock_cols
    )


def with_zone(stations: DataFrame) -> DataFrame:
    """Return each station with its coordinates, its ``zone`` and that zone's ``area`` code."""
    locations = stations.select("station", "station_name", "lat", "lon")
    return locations.withColumns(
        {"zone": zone_name("lat", "lon"), "area": zone_area("lat", "lon")}
    )


def with_area(
    rows: DataFrame, stations: DataFrame, name: str = "station_name", area: str = "area"
) -> DataFrame:
    """Add the station's area code by exact match on column ``name``. Unmatched rows get ``UNKNOWN_AREA``."""
    area_lookup = stations.select(
        F.col("station_name").alias(name), zone_area("lat", "lon").alias(area)
    )
    return rows.join(area_lookup, name, "left").fillna({area: UNKNOWN_AREA})
