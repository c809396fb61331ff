"""Parsers for the JSON feeds: hourly weather, sunrise and sunset times, and bank holidays."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining, is_finite
from spokeflow.functions.parsing import (
    json_number,
    parse_date,
    parse_feed_timestamp,
    parse_json,
)

# Maps each weather column to its source array in the feed.
WEATHER_ARRAYS = {
    "temperature": "temperature_2m",
    "rainfall": "rain",
    "snowfall": "snowfall",
    "cloudcover": "cloudcover",
    "wind_speed": "windspeed_10m",
    "wind_direction": "winddirection_10m",
}
WEATHER = tuple(WEATHER_ARRAYS)
HOLIDAY_REGION = "england-and-wales"


def _parse_feed_section(
    documents_df: DataFrame, feed: str, section_key: str, fields_ddl: str
) -> DataFrame:
    """Extract the fields under one top-level key from each valid document of a feed."""
    section = parse_json("payload", f"struct<`{section_key}`:struct<{fields_ddl}>>")[
        section_key
    ]
    return (
        documents_df.filter(F.col("feed") == feed)
        .select(prevent_inlining(section).alias("section"))
        .select("section.*")
    )


def _explode_parallel_arrays(*array_cols: str) -> Column:
    """Explode parallel arrays into one row per index, padding missing or shorter arrays with nulls."""
    return F.inline(
        F.arrays_zip(*(F.expr(f"coalesce({name}, array())") for name in array_cols))
    )


def parse_weather_readings(
    documents_df: DataFrame, column_mapping: Mapping[str, str] = WEATHER_ARRAYS
) -> DataFrame:
    """Parse weather documents into one row per valid timestamp, with a column per ``column_mapping`` entry."""
    fields_ddl = ",".join(
        [
            "time:array<string>",
            *(f"{field}:array<variant>" for field in column_mapping.values()),
        ]
    )
    return (
        _parse_feed_section(documents_df, "weather_hourly", "hourly", fields_ddl)
        .select(
            _explode_parallel_arrays("time", *column_mapping.values()).alias(
                "startdate", *column_mapping
            )
        )
        .withColumn("startdate", prevent_inlining(parse_feed_timestamp("startdate")))
        .filter("startdate IS NOT NULL")
        .withColumns({name: json_number(name) for name in column_mapping})
        # Null out non-finite values: a single double overflow would become the maximum used to scale all hours.
        .withColumns(
            {name: F.when(is_finite(name), F.col(name)) for name in column_mapping}
        )
    )


def parse_sun_times(documents_df: DataFrame) -> DataFrame:
    """Parse ``sun_daily`` documents into one row per valid sunrise, with its sunset if present."""
    return (
        _parse_feed_section(
            documents_df,
            "sun_daily",
            "daily",
            "sunrise:array<string>,sunset:array<string>",
        )
        .select(
            _explode_parallel_arrays("sunrise", "sunset").alias("sunrise", "sunset")
        )
        .withColumns(
            {name: parse_feed_timestamp(name) for name in ("sunrise", "sunset")}
        )
        .filter("sunrise IS NOT NULL")
    )


def parse_holidays(documents_df: DataFrame, region: str = HOLIDAY_REGION) -> DataFrame:
    """Parse a region's bank holidays, dropping those without a valid date."""
    return (
        _parse_feed_section(
            documents_df,
            "bank_holidays",
            region,
            "events:array<struct<title:string,date:string>>",
        )
        .select(F.inline("events"))
        .select("title", parse_date("date").alias("holiday_date"))
        .filter("holiday_date IS NOT NULL")
    )
