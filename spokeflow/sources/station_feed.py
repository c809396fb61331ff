"""Parse the live station feed, whose JSON payloads contain one entry per station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null
from spokeflow.functions.parsing import json_number, parse_count, parse_json

_NAMES_SCHEMA = "array<struct<commonName:string>>"
_ENTRIES_SCHEMA = (
    "array<struct<commonName:string,lat:variant,lon:variant,"
    "additionalProperties:array<struct<key:string,value:string>>>>"
)

# Maps each output column to the key of its integer value in an entry's property list.
_PROPERTY_KEYS = {
    "s_id": "TerminalName",
    "bikes": "NbBikes",
    "empty_docks": "NbEmptyDocks",
    "standard_bikes": "NbStandardBikes",
    "e_bikes": "NbEBikes",
    "installed_docks": "NbDocks",
}

# Maps reading column names to status history column names.
_STATUS_COLUMN_MAP = {
    "poll_id": "poll_id",
    "polled_at": "time_api",
    "station_name": "station_name",
    "lat": "s_lat",
    "lon": "s_lon",
    "bikes": "s_num_bikes",
    "empty_docks": "s_num_empty_docks",
    "docks": "s_num_docks",
    "s_id": "s_id",
}


def parse_station_names(polls: DataFrame) -> DataFrame:
    """Extract each entry's ``station_name`` and poll metadata. Four times faster than :func:`parse_readings`."""
    names = parse_json("payload", _NAMES_SCHEMA)["commonName"]
    return polls.select("poll_id", "polled_at", F.explode(names).alias("station_name"))


def _last_property_value(key: str) -> Column:
    """Return the value of the last occurrence of ``key``. A missing key indexes out of bounds and yields null."""
    return F.expr(
        f"get(texts, array_size(keys) - int(array_position(reverse(keys), '{key}')))"
    )


def parse_readings(polls: DataFrame) -> DataFrame:
    """Parse batch or streaming polls into one typed row per station entry, skipping malformed payloads.

    ``place`` is the entry's index in its payload. ``docks`` counts working docks, whether occupied or empty;
    ``installed_docks`` also includes broken ones.
    """
    return (
        polls.select(
            "poll_id",
            "polled_at",
            F.posexplode(parse_json("payload", _ENTRIES_SCHEMA)).alias(
                "place", "entry"
            ),
        )
        .filter("entry IS NOT NULL")
        .selectExpr(
            "*",
            "entry.additionalProperties.key AS keys",
            "entry.additionalProperties.value AS texts",
        )
        .select(
            "poll_id",
            "polled_at",
            "place",
            F.col("entry.commonName").alias("station_name"),
            json_number("entry.lat").alias("lat"),
            json_number("entry.lon").alias("lon"),
            # Use a generator so each lookup is evaluated once, however often it is referenced downstream.
            F.inline(
                F.array(
                    F.struct(
                        *(
                            _last_property_value(key).alias(name)
                            for name, key in _PROPERTY_KEYS.items()
                        )
                    )
                )
            ),
        )
        .withColumns({name: parse_count(name) for name in _PROPERTY_KEYS})
        .withColumns(
            {
                "s_id": F.col("s_id").cast("bigint"),
                "docks": F.expr("bikes + empty_docks"),
            }
        )
    )


def parse_complete_readings(polls: DataFrame) -> DataFrame:
    """Parse readings, keeping those with a non-null terminal ID, bike count and empty dock count."""
    return parse_readings(polls).filter(all_not_null("s_id", "bikes", "empty_docks"))


def recency_sort_key() -> Column:
    """Return a key that sorts readings from oldest to newest, regardless of arrival order."""
    return F.struct("polled_at", "poll_id", "place")


def to_status_columns(readings: DataFrame) -> DataFrame:
    """Select and rename reading columns to match the status history schema."""
    return readings.selectExpr(
        *(
            f"{old} AS {new}"
            for old, new in _STATUS_COLUMN_MAP.items()
            if old in readings.columns
        )
    )
