"""Tests for trip file ingestion: on-disk directories, failure recovery and idempotency. The CSV lines are synthetic."""

from pathlib import Path

import pytest

from spokeflow.periods import Period
from spokeflow.plans import ingest
from spokeflow.sources import landing
from spokeflow.sources.inputs import load
from spokeflow.sources.tables import Table
from spokeflow.streaming.trips import stream_trip_counts
from tests.awkward import EARLY_HEADER, EBIKE_HEADER, at, make_trip
from tests.support import (
    assert_same_rows,
    run_reference_query,
    write_inputs,
    get_file_mtimes,
)


def test_ingest_folder_parses_each_file_using_its_header(spark, tmp_path, output_dir):
    early_line = '1,600,5,04/01/2020 00:20,1,"B, Ash",04/01/2020 00:10,2,A'
    file_contents = {
        "01 Log [Jan]+Feb 100%.csv": f"\ufeff{EARLY_HEADER}\r\n{early_line}\r\n{early_line}\r\n1,2,3\r\n",
        "02Log2022.csv": f'{EBIKE_HEADER}\n"2","2022-09-14 08:00","A","C","1m","60000"\n"3","2022-09-14 08:00","A","C","","6',
        "03Unknown.csv": "Ref,Secs\n1,2\n",
        "04Empty.csv": "",
        "notes.txt": f"{EARLY_HEADER}\n{early_line}\n",
    }
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for name, text in file_contents.items():
        (download_dir / name).write_text(text, encoding="utf-8", newline="")

    expected = [
        (at("2020-01-04"), "A", "B, Ash", 2),
        (at("2022-09-14 08:00"), "A", "C", 1),
    ]
    for _ in range(2):
        assert (
            sorted(ingest.ingest_folder(spark, str(download_dir), output_dir).collect())
            == expected
        )
    autumn_df = ingest.read_hourly_trips(
        spark, output_dir, Period.of("2022-09-01", "2023-01-01")
    )
    assert (autumn_df.collect(), len(autumn_df.inputFiles())) == (expected[1:], 1)


def test_land_files_splits_large_file_into_parts_with_headers(
    spark, awkward_dir, tmp_path, output_dir
):
    landing_dir = str(tmp_path / "landing")
    lines_df = load(spark, awkward_dir, "trip_lines")
    files_df = load(spark, awkward_dir, "trip_files")
    manifest_df = landing.land_files(lines_df, files_df, landing_dir, lines_per_part=10)
    assert [
        path.read_text().splitlines()[0]
        for path in Path(landing_dir).glob("file_id=0/part-*")
    ] == [EARLY_HEADER] * 3
    ingested_df = ingest.ingest_folder(spark, landing_dir, output_dir, manifest_df)
    assert_same_rows(ingested_df, run_reference_query(awkward_dir, "ingest_trip_files"))


def test_rejected_lines_are_quarantined_with_reason(spark, awkward_dir, output_dir):
    report_df = ingest.trip_file_quality(spark, awkward_dir, output_dir=output_dir)
    rejected_rows = Table(spark, f"{output_dir}/rejected_lines").read().collect()
    assert (
        len(rejected_rows) == report_df.selectExpr("sum(n_lines - n_trips)").first()[0]
    )
    reasons = {row.csv_line: row.reason for row in rejected_rows}
    assert (reasons[EARLY_HEADER], reasons["1,2,3"]) == ("bad_start", "unreadable")


def test_batch_load_resumes_after_interruption(
    spark, awkward_dir, output_dir, monkeypatch
):
    original_commit = Table._commit

    def fail_on_2022_commit(table, write):
        if write.label.startswith("2022"):
            raise InterruptedError
        original_commit(table, write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_on_2022_commit)
        ingest.append_trip_batches(spark, awkward_dir, output_dir=output_dir)
    table = Table(spark, f"{output_dir}/hourly_trip_batches")
    committed_dirs = table.folders()
    assert {label[:4] for label in table.labels()} == {"2019", "2020", "2021"}

    resumed_df = ingest.append_trip_batches(spark, awkward_dir, output_dir=output_dir)
    assert_same_rows(
        resumed_df, run_reference_query(awkward_dir, "append_trip_batches")
    )
    assert table.folders()[:3] == committed_dirs


def test_upsert_is_idempotent_and_skips_writes_on_rerun(spark, awkward_dir, output_dir):
    first_run_df = ingest.upsert_landed_trips(spark, awkward_dir, output_dir=output_dir)
    mtimes = get_file_mtimes(output_dir)
    assert_same_rows(
        ingest.upsert_landed_trips(spark, awkward_dir, output_dir=output_dir),
        first_run_df,
    )
    assert get_file_mtimes(output_dir) == mtimes


def make_early_line(rental_id: int, origin: str, duration: int = 600) -> str:
    return (
        f'{rental_id},{duration},5,04/01/2020 00:20,1,B,04/01/2020 00:10,2,"{origin}"'
    )


def make_weekly_file(file_id: int, landed_at: str) -> tuple:
    return file_id, f" {file_id}Log2020.csv", EARLY_HEADER, at(landed_at)


def test_all_loaders_preserve_line_breaks_in_station_names(spark, tmp_path):
    names = ["Two\r\nLines", "Return\r", "Stuffed\r\0\n", "Plain"]
    lines = [(i, 1, make_early_line(i, name)) for i, name in enumerate(names)]
    data_dir = write_inputs(
        tmp_path, trip_files=[make_weekly_file(1, "2020-01-10")], trip_lines=lines
    )
    for job in (
        ingest.ingest_trip_files,
        ingest.append_trip_batches,
        stream_trip_counts,
    ):
        assert dict(
            job(spark, data_dir).select("startstation", "nooftrips").collect()
        ) == dict.fromkeys(names, 1)


def test_sparse_line_ids_land_in_single_directory(spark, tmp_path):
    lines = [(i * 10**6, 1, make_early_line(i, "A")) for i in range(-100, 100)]
    data_dir = write_inputs(
        tmp_path, trip_files=[make_weekly_file(1, "2020-01-10")], trip_lines=lines
    )
    manifest_df = landing.land_files(
        load(spark, data_dir, "trip_lines"),
        load(spark, data_dir, "trip_files"),
        f"{tmp_path}/in",
    )
    assert (
        [row.entry for row in manifest_df.collect()]
        == [path.name for path in tmp_path.glob("in/*/")]
        == ["file_id=1"]
    )
    assert landing.read_trips(manifest_df, f"{tmp_path}/in").count() == 200


def test_late_arriving_file_is_ingested_exactly_once(spark, tmp_path, output_dir):
    files = [
        make_weekly_file(1, "2020-01-10"),
        make_weekly_file(2, "2021-01-10"),
        make_weekly_file(3, "2020-12-01"),
    ]
    lines = [(file_id, file_id, make_early_line(file_id, "A")) for file_id in (1, 2, 3)]
    for n_files, expected in (
        (2, [(2020, 1), (2021, 1)]),
        (3, [(2020, 2), (2021, 1)]),
        (3, [(2020, 2), (2021, 1)]),
    ):
        data_dir = write_inputs(
            tmp_path / "input", trip_files=files[:n_files], trip_lines=lines[:n_files]
        )
        batches_df = ingest.append_trip_batches(spark, data_dir, output_dir=output_dir)
        assert (
            sorted(batches_df.select("batch_year", "nooftrips").collect()) == expected
        )


def test_incremental_upserts_keep_latest_records_and_read_without_shuffle(
    spark, tmp_path, output_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rentals = [
        make_trip(rental_id, at("2020-01-04"), "A", "B", 1)
        for rental_id in (1, 1, 2, 2)
    ]
    files = [
        make_weekly_file(1, "2020-01-10"),
        make_weekly_file(2, "2020-01-17"),
        make_weekly_file(3, "2020-01-03"),
    ]
    changes = [(1, 2, 20), (1, 3, 30), (2, 3, 31), (2, 4, 40), (3, 2, 99)]
    lines = [
        (i, file_id, make_early_line(rental_id, "A", duration))
        for i, (file_id, rental_id, duration) in enumerate(changes)
    ]
    for n_files in (1, 2, 3):
        data_dir = write_inputs(
            tmp_path / "input",
            rentals=rentals,
            trip_files=files[:n_files],
            trip_lines=lines,
        )
        merged_df = ingest.upsert_landed_trips(session, data_dir, output_dir=output_dir)
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected = [
        (1, 1, "kept"),
        (1, 1, "kept"),
        (2, 20, "updated"),
        (3, 31, "updated"),
        (4, 40, "inserted"),
    ]
    assert (
        sorted(merged_df.select("rental_id", "duration", "outcome").collect())
        == expected
    )
