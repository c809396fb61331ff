"""Trip planning from forecasts: station availability, trip feasibility and alternative stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining, most_frequent
from spokeflow.functions.names import station_key
from spokeflow.functions.times import floor_hour, from_epoch_hour, epoch_hour
from spokeflow.operators.forecasts import forecast_at
from spokeflow.session import spread_by

_ENDPOINT_COLUMNS = ["origin_station", "destination_station"]
_OUTPUT_WEATHER_COLUMNS = ("temperature", "rainfall")


def with_projected_stock(
    states: DataFrame, stations: DataFrame, hours: int, horizon: Column | int
) -> DataFrame:
    """Project each station's stock from its forecast balances, clamping each step between zero and capacity.

    Adds ``docks``, ``now`` (the epoch hour of the latest poll) and ``stocks`` (the stock after each of the next
    ``hours``). The array is null unless the station has a dock count and ``horizon`` covers all those hours.
    """

    def append_next_stock(acc: Column, step: Column) -> Column:
        stock = F.element_at(acc, -1) + forecast_at(step)
        return F.array_append(
            acc, F.least(F.greatest(stock, F.lit(0.0)), F.col("docks"))
        )

    model_age = F.col("now") - epoch_hour("trained_to")
    stocks = F.aggregate(
        F.sequence(model_age + 1, model_age + hours),
        F.array(F.col("stock")),
        append_next_stock,
    )
    current_stock = stations.filter("docks IS NOT NULL").select(
        "station",
        "docks",
        epoch_hour("polled_at").alias("now"),
        F.col("bikes").cast("double").alias("stock"),
    )
    joined = spread_by(states, "station").join(
        current_stock.hint("shuffle_hash"), "station", "left"
    )
    within_horizon = model_age.between(0, horizon - hours)
    return joined.withColumn(
        "stocks", prevent_inlining(F.when(within_horizon, F.slice(stocks, 2, hours)))
    )


def project_stock(
    stations: DataFrame, states: DataFrame, hours: int, horizon: int
) -> DataFrame:
    """Explode the output of :func:`with_projected_stock` into hourly rows with ``bikes`` and ``free_docks``."""
    return (
        with_projected_stock(states, stations, hours, horizon)
        .select(
            "station", "now", "docks", F.posexplode("stocks").alias("ahead", "bikes")
        )
        .withColumn("startdate", from_epoch_hour(F.col("now") + F.col("ahead") + 1))
        .selectExpr(
            "station", "startdate", "bikes", "docks - bikes AS free_docks", "docks"
        )
    )


def schedule_requests(
    requests: DataFrame, durations: DataFrame, availability: DataFrame
) -> DataFrame:
    """Return each request's station keys, duration, departure and arrival hours, and projected availability."""
    origin_bikes = availability.selectExpr(
        "station AS origin_station", "startdate AS depart_hour", "bikes"
    )
    destination_docks = availability.selectExpr(
        "station AS destination_station", "startdate AS arrive_hour", "free_docks"
    )
    arrival_time = F.expr("depart_at + coalesce(duration, 0) * INTERVAL 1 SECOND")
    return (
        requests.withColumn("origin_station", station_key("origin"))
        .withColumn("destination_station", station_key("destination"))
        .join(
            durations.withColumnRenamed("median_duration", "duration"),
            _ENDPOINT_COLUMNS,
            "left",
        )
        .withColumns(
            {
                "depart_hour": floor_hour("depart_at"),
                "arrive_hour": floor_hour(arrival_time),
            }
        )
        .join(origin_bikes, ["origin_station", "depart_hour"], "left")
        .join(destination_docks, ["destination_station", "arrive_hour"], "left")
        .select(
            "request_id",
            *_ENDPOINT_COLUMNS,
            "duration",
            "depart_hour",
            "arrive_hour",
            "bikes",
            "free_docks",
        )
    )


def with_weather_and_feasibility(
    scheduled_requests: DataFrame, weather_forecast: DataFrame
) -> DataFrame:
    """Add the departure weather and a ``feasible`` flag, which is null if it depends on unknown availability."""
    hourly_weather = (
        weather_forecast.withColumns(
            {name: F.expr(f"nanvl({name}, NULL)") for name in _OUTPUT_WEATHER_COLUMNS}
        )
        .groupBy(F.col("startdate").alias("depart_hour"))
        .agg(*(most_frequent(name).alias(name) for name in _OUTPUT_WEATHER_COLUMNS))
    )
    is_feasible = (F.col("bikes") >= 1) & (F.col("free_docks") >= 1)
    with_weather = scheduled_requests.join(hourly_weather, "depart_hour", "left")
    return with_weather.select(
        *scheduled_requests.columns,
        *_OUTPUT_WEATHER_COLUMNS,
        is_feasible.alias("feasible"),
    )


def find_alternative_stations(
    scheduled_requests: DataFrame, neighbours: DataFrame, availability: DataFrame
) -> DataFrame:
    """For each empty origin or full destination, find the nearest neighbour with a bike or free dock at that hour.

    Alternatives are computed once per station, hour and side, then joined to the requests.
    """
    demand_sql = """stack(2,
        'origin', origin_station, depart_hour, bikes,
        'destination', destination_station, arrive_hour, free_docks
    ) AS (side, station, needed_at, found)"""
    supply_sql = (
        "stack(2, 'origin', bikes, 'destination', free_docks) AS (side, available)"
    )
    shortages = scheduled_requests.selectExpr("request_id", demand_sql).filter(
        "found < 1"
    )
    candidates = availability.selectExpr(
        "station AS neighbour", "startdate AS needed_at", supply_sql
    ).filter("available >= 1")

    join_keys = ["side", "station", "needed_at"]
    alternative = F.struct(
        F.col("neighbour").alias("alternative"), "distance_m", "available"
    )
    nearest = (
        neighbours.join(candidates, "neighbour")
        .groupBy(join_keys)
        .agg(F.min_by(alternative, "place").alias("offer"))
    )
    return shortages.join(nearest, join_keys, "left").select(
        "request_id", *join_keys, "offer.*"
    )
