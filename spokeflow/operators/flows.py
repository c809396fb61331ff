"""Aggregation of trips into route counts and station balances.

The operators share one input schema, *route counts*: ``startdate``, ``startstation``, ``endstation``
and ``nooftrips``. A single trip has a count of 1, so they work on both raw trips and stored hourly rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null, sum_columns
from spokeflow.functions.names import station_key
from spokeflow.functions.times import hour_window_start
from spokeflow.operators.day_sheets import (
    explode_active_hours,
    aggregate_daily_arrays,
    aggregate_hourly,
    merge_by_station_key,
)
from spokeflow.operators.grouping import group_by_sized_partitions
from spokeflow.periods import Period
from spokeflow.sources.scratch import materialize

ROUTE = ("startstation", "endstation")
ROUTE_COUNT_SCHEMA = (
    "startdate timestamp_ntz, startstation string, endstation string, nooftrips bigint"
)
LONG_TRIP_SECONDS = 3600


def select_routed_trips(trips: DataFrame, period: Period | None = None) -> DataFrame:
    """Select trips with a start time and both station names, using the route-count column names."""
    if period:
        trips = trips.filter(period.contains("start_date"))
    return trips.filter(
        all_not_null("start_date", "start_station_name", "end_station_name")
    ).selectExpr(
        "start_date AS startdate",
        "start_station_name AS startstation",
        "end_station_name AS endstation",
        "duration",
    )


def counted_trips(trips: DataFrame, period: Period | None = None) -> DataFrame:
    """Return completed routed trips (those with a non-null duration) as route counts of 1."""
    return (
        select_routed_trips(trips, period)
        .filter(all_not_null("duration"))
        .withColumn("nooftrips", F.lit(1).cast("bigint"))
    )


def hourly_route_counts(routed: DataFrame, *, by_time: bool = False) -> DataFrame:
    """Count completed trips per start hour and route. A route with only unfinished trips gets a count of 0.

    With ``by_time`` a large result is range-partitioned by time, so each task that reads it back covers few days.
    """
    hourly = routed.withColumn("startdate", hour_window_start("startdate"))
    return group_by_sized_partitions(hourly, "startdate", *ROUTE, ordered=by_time).agg(
        F.count("duration").alias("nooftrips")
    )


def summed_routes(routes: DataFrame) -> DataFrame:
    """Sum route counts into one row per start time and route."""
    return group_by_sized_partitions(routes, "startdate", *ROUTE).agg(
        *sum_columns("nooftrips")
    )


def short_trip_counts(trips: DataFrame, period: Period) -> DataFrame:
    """Count the period's trips shorter than an hour, per exact start time and route."""
    return summed_routes(
        counted_trips(trips, period).filter(F.col("duration") < LONG_TRIP_SECONDS)
    )


def explode_route_endpoints(routes: DataFrame) -> DataFrame:
    """Explode each route into a departure and an arrival row with that station's flows. Both use the start time."""
    return routes.selectExpr("*", "explode(array(false, true)) AS arriving").selectExpr(
        "startdate",
        "arriving",
        "if(arriving, endstation, startstation) AS station_name",
        "if(arriving, 0, nooftrips) AS departures",
        "if(arriving, nooftrips, 0) AS arrivals",
        "if(arriving, nooftrips, -nooftrips) AS balance",
    )


def hourly_flows(routes: DataFrame) -> DataFrame:
    """Compute outflow (negative), inflow and balance per hour and station."""
    return aggregate_hourly(
        explode_route_endpoints(routes), ["departures", "arrivals"]
    ).selectExpr(
        "startdate",
        "station",
        "-departures AS outflow",
        "arrivals AS inflow",
        "arrivals - departures AS balance",
    )


def net_balance(routes: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per hour and station."""
    return aggregate_hourly(explode_route_endpoints(routes), ["balance"])


def unambiguous_net_balance(routes: DataFrame) -> DataFrame:
    """Compute net balance, excluding a station's departures or arrivals if it has multiple spellings in that direction."""
    endpoint_keys = ["station_name", "arriving"]
    daily_df = materialize(
        aggregate_daily_arrays(
            explode_route_endpoints(routes), endpoint_keys, ["balance"]
        )
    )
    unambiguous_names = (
        daily_df.select(endpoint_keys)
        .distinct()
        .groupBy(station_key("station_name"), "arriving")
        .agg(
            F.min("station_name").alias("station_name"), F.count("*").alias("spellings")
        )
        .filter("spellings = 1")
        .select(endpoint_keys)
    )
    return explode_active_hours(
        merge_by_station_key(
            daily_df.join(unambiguous_names, endpoint_keys, "left_semi").drop(
                "arriving"
            )
        )
    )


def pivot_balances(balances: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Pivot net balances to wide format: one row per hour and one column for each of the given station keys."""
    return (
        balances.groupBy("startdate")
        .pivot("station", list(stations))
        .sum("balance")
        .fillna(0)
    )


def station_traffic(routes: DataFrame) -> DataFrame:
    """Compute all-time departures, arrivals and their total per station."""
    return (
        explode_route_endpoints(routes)
        .groupBy("station_name")
        .agg(*sum_columns("departures", "arrivals"))
        .groupBy(station_key("station_name").alias("station"))
        .agg(*sum_columns("departures", "arrivals"))
        .withColumn("total", F.col("departures") + F.col("arrivals"))
    )


def with_grand_total(traffic: DataFrame) -> DataFrame:
    """Append a "TOTAL" row, even if the input is empty. The label cannot collide with the lowercase station keys."""
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in traffic.columns
        if name != "station"
    )
    return traffic.unionByName(traffic.agg(F.lit("TOTAL").alias("station"), *totals))


def busiest_stations(traffic: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` stations by each measure. Each task applies the limit locally before the shuffle."""
    rank_window = Window.partitionBy("measure").orderBy(F.desc("trips"), "station")
    return (
        traffic.unpivot(
            "station", ["departures", "arrivals", "total"], "measure", "trips"
        )
        .select(
            "measure",
            F.row_number().over(rank_window).alias("place"),
            "station",
            "trips",
        )
        .filter(F.col("place") <= top_n)
    )
