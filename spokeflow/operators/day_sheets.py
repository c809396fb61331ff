"""Hourly sums per station, stored as daily arrays: one row per station and day with 24 hourly values.

Nearly every job starts by summing trips per station and hour. With the hours packed into arrays, Spark
hashes, shuffles and sorts up to 24 times fewer rows. Rows are aggregated by raw name before names are
normalized, so a busy station is reduced before any shuffle and normalization runs once per day, not per trip.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.names import station_key
from spokeflow.functions.times import (
    HOURS_PER_DAY,
    epoch_day,
    from_epoch_hour,
    hour_of_day,
    hourly_sequence,
)
from spokeflow.session import spread_by


def _hourly_array(name: str, hour_exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(hour_exprs)})").alias(name)


def aggregate_daily_arrays(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum rows by ``keys`` and ``day``, the epoch day of their ``startdate``.

    Each measure becomes an array of 24 hourly sums, with null for hours without rows.
    """
    arrays = (
        _hourly_array(
            name,
            (
                f"sum({name}) FILTER (WHERE hour = {hour})"
                for hour in range(HOURS_PER_DAY)
            ),
        )
        for name in measures
    )
    day_hour_df = df.withColumns(
        {"day": epoch_day("startdate"), "hour": hour_of_day("startdate")}
    )
    return day_hour_df.groupBy(*keys, "day").agg(*arrays)


def merge_by_station_key(daily_df: DataFrame, *, by_station: bool = False) -> DataFrame:
    """Roll up daily arrays from the raw ``station_name``, which is never null, to the normalized ``station`` key.

    With ``by_station`` the result is partitioned by station, so per-station work needs no further shuffle.
    """
    # With a nullable key, a later join would push down its null check and run the normalization on every trip.
    key = F.coalesce(station_key("station_name"), F.lit(""))
    measures = daily_df.drop("station_name", "day").columns
    daily_df = daily_df.select(key.alias("station"), "day", *measures)
    if by_station:
        daily_df = spread_by(daily_df, "station")
    arrays = (
        _hourly_array(
            name, (f"sum(get({name}, {hour}))" for hour in range(HOURS_PER_DAY))
        )
        for name in measures
    )
    return daily_df.groupBy("station", "day").agg(*arrays)


def explode_active_hours(daily_df: DataFrame, key: str = "station") -> DataFrame:
    """Explode daily arrays into rows of ``startdate``, key and measures, dropping hours without data."""
    measures = daily_df.drop(key, "day").columns
    hours = hourly_sequence(
        from_epoch_hour(F.col("day") * HOURS_PER_DAY), HOURS_PER_DAY
    )
    return (
        daily_df.select("*", F.posexplode(hours).alias("hour", "startdate"))
        .selectExpr("startdate", key, *(f"{name}[hour] AS {name}" for name in measures))
        .filter(F.coalesce(*measures).isNotNull())
    )


def aggregate_hourly(
    df: DataFrame, measures: Sequence[str], *, by_station: bool = False
) -> DataFrame:
    """Sum rows with a raw ``station_name`` per hour and ``station`` key, omitting hours without data."""
    return explode_active_hours(
        merge_by_station_key(
            aggregate_daily_arrays(df, ["station_name"], measures),
            by_station=by_station,
        )
    )
