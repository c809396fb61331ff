"""Select trip CSV files from a listing and parse their different header layouts into one schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining
from spokeflow.functions.names import trim_whitespace
from spokeflow.functions.parsing import (
    csv_field_count,
    csv_value,
    parse_integer,
    parse_trip_time,
    split_csv,
)

# Header aliases for each trip field, lower-cased with spaces and underscores removed.
FIELD_HEADERS = {
    "rental_id": ("rentalid", "number"),
    "duration": ("duration", "durationseconds"),
    "duration_ms": ("totalduration(ms)",),
    "bike_id": ("bikeid", "bikenumber"),
    "start_date": ("startdate",),
    "start_station_id": ("startstationid", "startstationnumber"),
    "start_station_name": ("startstationname", "startstation"),
    "end_date": ("enddate",),
    "end_station_id": ("endstationid", "endstationnumber"),
    "end_station_name": ("endstationname", "endstation"),
}
TRIP_COLUMNS = tuple(name for name in FIELD_HEADERS if name != "duration_ms")
_INTEGER_FIELDS = (
    "rental_id",
    "duration",
    "duration_ms",
    "bike_id",
    "start_station_id",
    "end_station_id",
)
_TEXT_FIELDS = ("start_station_name", "end_station_name")

# Parse status values for a line.
TRIP = "trip"
UNREADABLE = "unreadable"
BAD_START = "bad_start"


def _is_csv_file() -> Column:
    return trim_whitespace("listed_name").endswith("csv")


def selected_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to trip CSV files."""
    return listing.filter(_is_csv_file())


def classify_listing(listing: DataFrame) -> DataFrame:
    """Flag the files selected for loading and classify each file's layout by name and by header."""
    file_name = trim_whitespace("listed_name")
    header = F.col("header_line")
    layout = (
        F.when(header.contains("Total duration (ms)"), "ebike")
        .when(header.contains("Duration_Seconds"), "variant")
        .when(header.contains("Rental Id"), "early")
        .otherwise("unknown")
    )
    return listing.select(
        "file_id",
        file_name.alias("file_name"),
        _is_csv_file().alias("selected"),
        # File names end with the year, and e-bikes were introduced in 2022.
        file_name.rlike(r"(?s)[23].csv\z").alias("named_ebike"),
        layout.alias("layout"),
    )


def get_file_layouts(listing: DataFrame) -> DataFrame:
    """Return the selected files with their ``n_fields`` and the zero-based ``positions`` of the trip fields.

    A field missing from the header has a null position; a malformed header has null ``n_fields``.
    """

    def build_position_sql(aliases: tuple[str, ...]) -> str:
        alias_positions = (
            f"nullif(array_position(headers, '{alias}'), 0)" for alias in aliases
        )
        return f"int(coalesce({', '.join(alias_positions)})) - 1"

    headers = F.transform(
        split_csv("header_line"), lambda header: F.translate(F.lower(header), " _", "")
    )
    positions = F.expr(
        f"array({', '.join(map(build_position_sql, FIELD_HEADERS.values()))})"
    )
    return (
        selected_files(listing)
        .withColumn("headers", prevent_inlining(headers))
        .withColumns({"n_fields": csv_field_count("headers"), "positions": positions})
        .drop("headers")
    )


def typed_trips(texts: DataFrame) -> DataFrame:
    """Parse string trip fields into integers and timestamps, with durations in whole seconds."""
    integer_cols = {name: parse_integer(name) for name in _INTEGER_FIELDS}
    return (
        texts.withColumn("start_date", prevent_inlining(parse_trip_time("start_date")))
        .withColumns({**integer_cols, "end_date": parse_trip_time("end_date")})
        .withColumn("duration", F.expr("coalesce(duration, duration_ms DIV 1000)"))
        .drop("duration_ms")
    )


def parse_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parse each non-empty line of a selected file using that file's header, retaining invalid lines.

    ``status`` is "trip", "unreadable" (malformed CSV or wrong field count) or "bad_start". Layouts
    are joined in as data, so a single scan handles any number of them.
    """
    status = (
        F.when(F.isnull("fields"), UNREADABLE)
        .when(F.isnull("start_date"), BAD_START)
        .otherwise(TRIP)
    )
    return (
        lines.filter(F.col("csv_line") != "")
        .join(get_file_layouts(listing), "file_id")
        .withColumn("fields", prevent_inlining(split_csv("csv_line")))
        .withColumn(
            "fields",
            F.when(csv_field_count("fields") == F.col("n_fields"), F.col("fields")),
        )
        .selectExpr(
            "*",
            *(
                f"get(fields, get(positions, {i})) AS {name}"
                for i, name in enumerate(FIELD_HEADERS)
            ),
        )
        .withColumns({name: csv_value(F.col(name)) for name in _TEXT_FIELDS})
        .transform(typed_trips)
        .select(
            "line_id",
            "file_id",
            "landed_at",
            "csv_line",
            status.alias("status"),
            *TRIP_COLUMNS,
        )
    )


def parse_trips(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parse valid lines into typed trips with their line ID, file ID and landing time."""
    return (
        parse_lines(lines, listing)
        .filter(F.isnotnull("start_date"))
        .drop("csv_line", "status")
    )
