"""Streams end with the batch result, however their input is cut, ordered, stopped and replayed."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokeflow.sources.inputs import load_stream
from spokeflow.streaming import status, trips
from spokeflow.streaming.sinks import append_stream
from tests.support import assert_same_rows, run_reference_query

STREAMS = [
    (trips.stream_trip_counts, "trip_lines"),
    (trips.stream_net_balance, "rentals"),
    (status.station_status_stream, "station_polls"),
    (status.stream_latest_status, "station_polls"),
    (status.stream_hourly_availability, "station_polls"),
]


def drop_last_commit(output_dir: str) -> None:
    """Leave the checkpoint as it is after a crash between writing a batch and recording it."""
    (commits,) = Path(output_dir).glob("*/_checkpoint/commits")
    newest = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (newest, commits / f".{newest.name}.crc"):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("job, source", STREAMS)
def test_stream_survives_restarts_replays_and_late_rows(
    spark, awkward_dir, tmp_path, output_dir, job, source
):
    data_dir = tmp_path / "input"
    arrivals = data_dir / f"{source}.parquet"
    arrivals.mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{awkward_dir}/trip_files.parquet"),
        data_dir / "trip_files.parquet",
    )
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    # Rows are dealt out in turn, except for the last one, which in the polls is a copy of the first.
    deliveries = np.append(np.arange(rows.num_rows - 1) % 3, 2)

    def deliver(*numbers: int):
        for number in numbers:
            pq.write_table(
                rows.filter(deliveries == number), arrivals / f"{number}.parquet"
            )
        return job(spark, str(data_dir), output_dir=output_dir, files_per_batch=1)

    deliver(0, 1)
    drop_last_commit(output_dir)
    assert_same_rows(deliver(2), run_reference_query(awkward_dir, job.__name__))


def test_a_stream_without_any_files_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "rentals.parquet").mkdir()
    assert trips.stream_net_balance(spark, str(tmp_path)).isEmpty()


def test_a_stream_that_keeps_running_waits_for_more(spark, awkward_dir, output_dir):
    query = append_stream(
        load_stream(spark, awkward_dir, "strike_days"), output_dir, keep_running=True
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert spark.read.parquet(output_dir).count() == 3
        assert query.isActive
    finally:
        query.stop()


def test_a_stream_that_keeps_running_needs_a_lasting_folder(spark, awkward_dir):
    with pytest.raises(ValueError, match="output_dir"):
        trips.stream_net_balance(spark, awkward_dir, keep_running=True)
