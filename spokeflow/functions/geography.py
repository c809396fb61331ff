"""City zones and distances."""

from math import inf
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CITY_WIDE = "City-wide"
OTHER = "Other"


class Zone(NamedTuple):
    """A latitude/longitude bounding box with exclusive bounds."""

    name: str
    area: str
    south: float = -inf
    north: float = inf
    west: float = -inf
    east: float = inf


# The six city zones and their area codes. Where bounding boxes overlap, the first match takes precedence.
ZONES = (
    Zone(
        "Central", "1", south=51.501072, north=51.523811, west=-0.182406, east=-0.101342
    ),
    Zone("North", "2", south=51.523811, west=-0.182406, east=-0.022306),
    Zone("West", "3", south=51.501072, east=-0.182406),
    Zone("South_West", "4", north=51.501631, east=-0.101342),
    Zone("East", "5", south=51.523811, west=-0.022306),
    Zone("South_East", "6", north=51.523811, west=-0.101342),
)


def _match_first_zone(lat: str, lon: str, label_field: str) -> Column:
    def build_predicate(zone: Zone) -> str:
        bounds = (
            (lat, ">", zone.south),
            (lat, "<", zone.north),
            (lon, ">", zone.west),
            (lon, "<", zone.east),
        )
        return " AND ".join(
            f"`{col_name}` {op} {bound}D"
            for col_name, op, bound in bounds
            if abs(bound) != inf
        )

    when_clauses = " ".join(
        f"WHEN {build_predicate(zone)} THEN '{getattr(zone, label_field)}'"
        for zone in ZONES
    )
    return F.expr(f"CASE {when_clauses} ELSE '{OTHER}' END")


def zone_name(lat: str, lon: str) -> Column:
    """Return a point's zone name, or "Other" if its coordinates are missing or match no zone."""
    return _match_first_zone(lat, lon, "name")


def zone_area(lat: str, lon: str) -> Column:
    """Return the area code ("1" to "6", or "Other") of the zone matched by :func:`zone_name`."""
    return _match_first_zone(lat, lon, "area")


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
