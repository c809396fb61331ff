"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "rentals": (
        "rental_id bigint, duration int, bike_id bigint, end_date timestamp_ntz, end_station_id bigint, "
        "end_station_name string, start_date timestamp_ntz, start_station_id bigint, start_station_name string"
    ),
    "trip_files": "file_id bigint, listed_name string, header_line string, landed_at timestamp_ntz",
    "trip_lines": "line_id bigint, file_id bigint, csv_line string",
    "station_polls": "poll_id bigint, polled_at timestamp_ntz, payload string",
    "feed_documents": "document_id bigint, feed string, fetched_at timestamp_ntz, payload string",
    "holiday_list": "holiday_name string, holiday_date date, bank_holiday int",
    "city_events": (
        "title string, start_date string, end_date string, venue string, latitude string, longitude string"
    ),
    "school_breaks": "break_date date, school_holidays string",
    "strike_days": "strike_date date, strike string",
    "future_covariates": (
        "startdate timestamp_ntz, temperature double, rainfall double, snowfall double, cloudcover double, "
        "wind_speed double, wind_direction double, daytime string, event_title string, "
        "event_start_date string, event_end_date string, event_location string, event_latitude string, "
        "event_longitude string, new_line boolean, lockdown boolean, school_holidays string, strike string"
    ),
    "model_files": (
        "file_path string, updated_at timestamp_ntz, trained_to timestamp_ntz, base_level double, "
        "season array<double>"
    ),
    "trip_requests": "request_id bigint, origin string, destination string, depart_at timestamp_ntz",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files in its directory."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
