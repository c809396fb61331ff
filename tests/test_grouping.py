"""Tests that route aggregation scales its partition count with input size without changing the results."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokeflow.catalog import get_jobs
from spokeflow.operators import flows, grouping
from spokeflow.plans.preparation import preprocess_net_balance
from spokeflow.plans.trips import load_completed_trip_counts
from tests.awkward import at, make_trip
from tests.support import assert_same_rows, run_reference_query, write_inputs


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "INPUT_BYTES_PER_TASK", 8 << 10)


def write_hourly_trips(directory, n_trips):
    start = at("2020-01-01 00:00")
    return write_inputs(
        directory,
        rentals=[
            make_trip(i, start + timedelta(hours=i), "A", "B") for i in range(n_trips)
        ],
    )


@pytest.mark.parametrize("count", [flows.hourly_route_counts, flows.summed_routes])
def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, count):
    def get_max_partition_size(n_trips):
        counts_df = count(
            load_completed_trip_counts(
                spark, write_hourly_trips(tmp_path / str(n_trips), n_trips), None
            )
        )
        partition_sizes = [
            row["count"]
            for row in counts_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_trips
        return max(partition_sizes)

    assert get_max_partition_size(24_000) < 1.5 * get_max_partition_size(6_000)


def test_cached_count_files_are_clustered_by_time(spark, tmp_path, output_dir):
    data_dir = write_hourly_trips(tmp_path / "input", 12_000)
    balances_df = preprocess_net_balance(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        balances_df, run_reference_query(data_dir, "preprocess_net_balance")
    )
    files = Path(output_dir).glob("hourly_counts*/*/*.parquet")
    hours_per_file = [pq.read_table(path)["startdate"].to_pylist() for path in files]
    assert max(max(hours) - min(hours) for hours in hours_per_file) < timedelta(
        hours=1_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_net_balance",
        "hourly_od_counts",
        "ingest_trip_files",
        "stream_trip_counts",
    ],
)
def test_repartitioning_edge_case_trips_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(
        grouping, "_input_bytes", lambda df: 10 * grouping.INPUT_BYTES_PER_TASK
    )
    assert_same_rows(
        get_jobs()[name](spark, awkward_dir), run_reference_query(awkward_dir, name)
    )


def test_aggregates_input_without_size_statistics(spark):
    route = at("2020-01-01 00:00"), "A", "B"
    routes_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(*route, 1), (*route, 2)]),
        flows.ROUTE_COUNT_SCHEMA,
    )
    assert flows.summed_routes(routes_df).collect() == [(*route, 3)]
