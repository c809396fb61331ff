"""Streaming jobs that maintain hourly trip aggregates.

Each job processes all available data and returns its table; with ``keep_running`` it checks for new files
every minute until stopped. Rerunning with the same ``output_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.columns import sum_columns
from spokeflow.functions.times import year_month
from spokeflow.operators import flows
from spokeflow.plans.ingest import hourly_trip_table
from spokeflow.session import repartition_small_scan
from spokeflow.sources.inputs import load, load_stream
from spokeflow.sources.trip_files import parse_trips
from spokeflow.sources.upserts import PartitionedTable
from spokeflow.streaming.sinks import resolve_stream_root, upsert_stream

BALANCE_SCHEMA = "startdate timestamp_ntz, station string, balance bigint"


def stream_trip_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert trip counts per hour and route into ``live_hourly_trips`` from incoming CSV lines."""
    table = hourly_trip_table(
        spark,
        f"{resolve_stream_root(spark, output_dir, keep_running)}/live_hourly_trips",
    )

    def upsert_batch(lines: DataFrame, label: str) -> None:
        trips = parse_trips(
            repartition_small_scan(lines), load(spark, data_dir, "trip_files")
        )
        table.merge(flows.hourly_route_counts(flows.select_routed_trips(trips)), label)

    line_stream = load_stream(spark, data_dir, "trip_lines", files_per_batch)
    upsert_stream(
        line_stream, upsert_batch, table.path, keep_running
    ).awaitTermination()
    return table.read()


def _sum_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("startdate", "station").agg(*sum_columns("balance"))


def stream_net_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert each station's hourly arrivals minus departures into ``live_net_balance`` from incoming trips."""
    path = f"{resolve_stream_root(spark, output_dir, keep_running)}/live_net_balance"
    table = PartitionedTable(
        spark, path, BALANCE_SCHEMA, _sum_balances, year_month("startdate")
    )

    def upsert_batch(trips: DataFrame, label: str) -> None:
        table.merge(flows.net_balance(trips), label)

    trip_stream = flows.counted_trips(
        load_stream(spark, data_dir, "rentals", files_per_batch)
    )
    upsert_stream(
        trip_stream, upsert_batch, table.path, keep_running
    ).awaitTermination()
    return table.read()
