"""Reports on the trip history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null, prevent_inlining
from spokeflow.functions.names import station_key, station_title
from spokeflow.functions.statistics import QUARTILES
from spokeflow.functions.times import floor_month, epoch_hour, hour_of_day
from spokeflow.operators import flows
from spokeflow.operators.durations import median_durations
from spokeflow.operators.flows import ROUTE
from spokeflow.operators.profiling import profile
from spokeflow.operators.stations import classify_name_roles, count_names_by_id
from spokeflow.periods import HISTORY, SUMMER, Period
from spokeflow.sources.inputs import load

# This accuracy bounds the quantile sketch's rank error at 0.1% of the group size.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def load_completed_trip_counts(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    """Load completed trips between named stations as route counts. Include all dates if ``period`` is None."""
    return flows.counted_trips(load(spark, data_dir, "rentals"), period)


def rentals_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the trip history: nulls, distinct values, spread and most frequent value."""
    return profile(load(spark, data_dir, "rentals"))


def hourly_od_counts(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count trips per start hour, start station and end station."""
    return flows.hourly_route_counts(
        flows.select_routed_trips(load(spark, data_dir, "rentals"), period)
    )


def summer_od_counts(
    spark: SparkSession, data_dir: str, *, period: Period = SUMMER
) -> DataFrame:
    """Count summer trips shorter than an hour per exact start time and route."""
    return flows.short_trip_counts(load(spark, data_dir, "rentals"), period)


def hour_of_day_od(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count trips per hour of day and route, giving an origin-destination matrix for each of the 24 hours."""
    return (
        load_completed_trip_counts(spark, data_dir, period)
        .groupBy(hour_of_day("startdate").alias("hour_of_day"), *ROUTE)
        .agg(F.count("*").alias("nooftrips"))
    )


def station_hourly_flows(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Compute each station's hourly outflow, inflow and net balance."""
    return flows.hourly_flows(load_completed_trip_counts(spark, data_dir, period))


def net_balance_unique_names(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Compute hourly net balances, dropping the flows of stations with multiple spellings."""
    return flows.unambiguous_net_balance(
        load_completed_trip_counts(spark, data_dir, period)
    )


def station_totals(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Sum each station's departures and arrivals, and add a grand total row."""
    return flows.with_grand_total(
        flows.station_traffic(load_completed_trip_counts(spark, data_dir, period))
    )


def top_stations(
    spark: SparkSession, data_dir: str, *, period: Period | None = None, top: int = 10
) -> DataFrame:
    """Rank the busiest stations by departures, arrivals and total traffic."""
    return flows.busiest_stations(
        flows.station_traffic(load_completed_trip_counts(spark, data_dir, period)), top
    )


def station_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station name as origin only, destination only or both."""
    return classify_name_roles(load(spark, data_dir, "rentals"))


def station_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a station name to its key and title, and count the spellings per key."""
    names_df = station_roles(spark, data_dir).withColumn(
        "station", prevent_inlining(station_key("station_name"))
    )
    spelling_counts_df = names_df.groupBy("station").agg(
        F.count("*").alias("n_spellings")
    )
    title = station_title("station").alias("title")
    return names_df.join(spelling_counts_df, "station").select(
        "station_name", "station", title, "n_spellings"
    )


def station_id_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each (station id, name) pair, most frequent name first, to detect renamed stations."""
    return count_names_by_id(load(spark, data_dir, "rentals"))


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median trip duration per route for the trip planner."""
    return median_durations(load(spark, data_dir, "rentals"))


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of trip duration per start station from mergeable sketches."""
    quartiles = F.percentile_approx(
        "duration", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        load(spark, data_dir, "rentals")
        .filter(all_not_null("start_station_name", "duration"))
        .groupBy(F.col("start_station_name").alias("startstation"))
        .agg(
            F.count("*").alias("trips"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES))
        )
    )


def approx_cube_sizes(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Estimate the trip cube's distinct stations, hours, routes and cells per month, shuffling only HLL sketches."""

    def build_sketch(column: str) -> Column:
        return F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS)

    sketches = {
        "stations": F.hll_union(
            build_sketch("startstation"), build_sketch("endstation")
        ),
        "hours": build_sketch("hour"),
        "routes": build_sketch("route"),
        "cells": build_sketch("cell"),
    }
    return (
        load_completed_trip_counts(spark, data_dir, period)
        .withColumns(
            {
                "hour": epoch_hour("startdate"),
                **{name: F.xxhash64(name) for name in ROUTE},
            }
        )
        .withColumns({"route": F.xxhash64(*ROUTE), "cell": F.xxhash64("hour", *ROUTE)})
        .groupBy(floor_month("startdate").alias("month_start"))
        .agg(
            F.count("*").alias("trips"),
            *(F.hll_sketch_estimate(hll).alias(name) for name, hll in sketches.items())
        )
    )


def approx_frequent_destinations(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    min_percent: int = 5
) -> DataFrame:
    """Find the destinations that account for at least ``min_percent`` percent of each station's departures.

    The counts are exact: partial aggregation by route before the shuffle costs no more than a sketch
    would, and reduces even the busiest station to one row per destination.
    """
    return (
        load_completed_trip_counts(spark, data_dir, period)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trips"))
        .select(
            *ROUTE,
            F.sum("trips").over(Window.partitionBy("startstation")).alias("departures"),
            "trips"
        )
        .filter(F.col("trips") * 100 >= F.col("departures") * min_percent)
    )
