"""Streaming jobs that maintain tables from the live station feed.

Each job processes all available data and returns its table; with ``keep_running`` it checks for new polls
every minute until stopped. Rerunning with the same ``output_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.columns import sum_columns
from spokeflow.functions.times import epoch_day, hour_window_start
from spokeflow.operators.stations import get_latest_readings
from spokeflow.session import cached, repartition_small_scan
from spokeflow.sources.inputs import load, load_stream
from spokeflow.sources.station_feed import (
    to_status_columns,
    parse_complete_readings,
    parse_readings,
)
from spokeflow.sources.upserts import UpsertTable, PartitionedTable
from spokeflow.streaming.sinks import append_stream, resolve_stream_root, upsert_stream

LATEST_SCHEMA = (
    "s_id bigint, poll_id bigint, polled_at timestamp_ntz, place int, station_name string, "
    "bikes int, empty_docks int, docks int"
)
AVAILABILITY_SCHEMA = (
    "s_id bigint, startdate timestamp_ntz, readings bigint, total_bikes bigint, min_bikes int, max_bikes int, "
    "empty_readings bigint, full_readings bigint"
)
PAGE_SCHEMA = "poll_id bigint, startdate timestamp_ntz"


def station_status_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append every feed reading to ``status_history``, including late and duplicate readings."""
    path = f"{resolve_stream_root(spark, output_dir, keep_running)}/status_history"
    poll_stream = load_stream(spark, data_dir, "station_polls", files_per_batch)
    if not keep_running:
        # Use all cores for a backlog. Repartitioning a single minute of polls would only create many small files.
        poll_stream = repartition_small_scan(
            poll_stream, sized_like=load(spark, data_dir, "station_polls")
        )
    status = to_status_columns(parse_readings(poll_stream))
    append_stream(status, path, keep_running).awaitTermination()
    return spark.read.schema(status.schema).parquet(path)


def _latest_per_terminal(rows: DataFrame) -> DataFrame:
    return get_latest_readings(
        rows.select(StructType.fromDDL(LATEST_SCHEMA).names), "s_id"
    )


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert each terminal's latest complete reading into ``latest_status``. Late data never overwrites newer data."""
    path = f"{resolve_stream_root(spark, output_dir, keep_running)}/latest_status"
    table = UpsertTable(spark, path, LATEST_SCHEMA, _latest_per_terminal)

    def upsert_batch(polls: DataFrame, label: str) -> None:
        table.merge(
            _latest_per_terminal(
                parse_complete_readings(repartition_small_scan(polls))
            ),
            label,
        )

    poll_stream = load_stream(spark, data_dir, "station_polls", files_per_batch)
    upsert_stream(
        poll_stream, upsert_batch, table.path, keep_running
    ).awaitTermination()
    return to_status_columns(table.read()).selectExpr("s_id", "* EXCEPT (s_id)")


def _deduplicate_readings(polls: DataFrame) -> DataFrame:
    """Return distinct readings with their hour. Deduplicating after parsing avoids shuffling raw payloads."""
    readings = parse_complete_readings(polls).withColumn(
        "startdate", hour_window_start("polled_at")
    )
    return readings.select(
        "poll_id", "place", "s_id", "startdate", "bikes", "empty_docks"
    ).distinct()


def _aggregate_availability(readings: DataFrame) -> DataFrame:
    return readings.groupBy("s_id", "startdate").agg(
        F.count("*").alias("readings"),
        F.sum("bikes").alias("total_bikes"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.count_if(F.col("bikes") == 0).alias("empty_readings"),
        F.count_if(F.col("empty_docks") == 0).alias("full_readings"),
    )


def _merge_availability(parts: DataFrame) -> DataFrame:
    return parts.groupBy("s_id", "startdate").agg(
        *sum_columns("readings", "total_bikes"),
        F.min("min_bikes").alias("min_bikes"),
        F.max("max_bikes").alias("max_bikes"),
        *sum_columns("empty_readings", "full_readings"),
    )


def stream_hourly_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain ``hourly_availability``: each terminal's hourly bike counts and how often it was empty or full.

    Polls are deduplicated however late a duplicate arrives. Built-in streaming deduplication would hold
    every poll ID in executor state indefinitely, so they are stored in ``counted_pages``, partitioned by day.
    """
    root = resolve_stream_root(spark, output_dir, keep_running)
    day_partition = epoch_day("startdate")
    table = PartitionedTable(
        spark,
        f"{root}/hourly_availability",
        AVAILABILITY_SCHEMA,
        _merge_availability,
        day_partition,
    )
    processed_polls = PartitionedTable(
        spark, f"{root}/counted_pages", PAGE_SCHEMA, DataFrame.distinct, day_partition
    )

    def upsert_batch(polls: DataFrame, label: str) -> None:
        with cached(_deduplicate_readings(repartition_small_scan(polls))) as readings:
            new_readings = readings.join(
                processed_polls.read_beside(readings), "poll_id", "left_anti"
            )
            # Record the poll IDs last. A batch that fails between the merges is replayed and skips the first one.
            table.merge(_aggregate_availability(new_readings), label)
            processed_polls.merge(
                readings.select("poll_id", "startdate").distinct(), label
            )

    poll_stream = load_stream(spark, data_dir, "station_polls", files_per_batch)
    upsert_stream(
        poll_stream, upsert_batch, table.path, keep_running
    ).awaitTermination()
    with_means = table.read().withColumn(
        "total_bikes", F.col("total_bikes") / F.col("readings")
    )
    return with_means.withColumnRenamed("total_bikes", "mean_bikes")
