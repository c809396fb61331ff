"""Tests for output persistence, cache reuse and input validation in the feature and preparation jobs."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc

from spokeflow.operators.encoding import FeatureEncoder, summarise_rows
from spokeflow.periods import Period
from spokeflow.plans import cubes, features, preparation, series
from spokeflow.sources.feeds import parse_weather_readings
from spokeflow.sources.inputs import load
from spokeflow.sources.tables import Table
from tests.awkward import at, make_edge_case_tables, make_trip
from tests.support import (
    as_pandas,
    assert_same_rows,
    run_reference_query,
    write_inputs,
    get_file_mtimes,
)

SIDE_TABLES = ("net_balance", "raw_features", "feature_encoder")


def test_preprocessing_rerun_reads_cached_counts(
    spark, awkward_dir, empty_dir, output_dir
):
    first_run_df = preparation.preprocess_net_balance(
        spark, awkward_dir, output_dir=output_dir
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/raw_features").read(),
        run_reference_query(awkward_dir, "build_raw_features"),
    )
    assert_same_rows(
        preparation.preprocess_net_balance(spark, empty_dir, output_dir=output_dir),
        first_run_df,
    )


def test_existing_model_table_is_reused_without_writes(
    spark, awkward_dir, empty_dir, output_dir
):
    options = {"station": "st_idas_row__elm", "output_dir": output_dir}
    expected = run_reference_query(awkward_dir, "station_model_table").filter(
        pc.field("station") == options["station"]
    )
    assert_same_rows(
        preparation.station_model_table(spark, awkward_dir, **options), expected
    )
    mtimes = get_file_mtimes(output_dir)
    assert_same_rows(
        preparation.station_model_table(spark, empty_dir, **options), expected
    )
    assert get_file_mtimes(output_dir) == mtimes

    balance_table, raw_table, encoder_table = (
        Table(spark, f"{output_dir}/{name}") for name in SIDE_TABLES
    )
    assert_same_rows(
        balance_table.read(), run_reference_query(awkward_dir, "preprocess_net_balance")
    )
    encoded_df = FeatureEncoder.load(encoder_table).transform(
        summarise_rows(raw_table.read().where("startdate <= '2023-06-19'"))
    )
    assert_same_rows(
        encoded_df, run_reference_query(awkward_dir, "encode_hourly_features")
    )


def test_existing_splits_are_reused(spark, awkward_dir, empty_dir, output_dir):
    preparation.station_split_sets(spark, awkward_dir, output_dir=output_dir)
    mtimes = get_file_mtimes(output_dir)
    report_df = preparation.load_training_sets(spark, empty_dir, output_dir=output_dir)
    assert_same_rows(report_df, run_reference_query(awkward_dir, "load_training_sets"))
    assert get_file_mtimes(output_dir) == mtimes


def test_writes_nothing_with_fewer_than_ten_hours_of_trips(spark, tmp_path, output_dir):
    nine_hours_of_trips = [
        make_trip(i, at(f"2020-03-24 0{i % 9}:00"), "A", "B") for i in range(30)
    ]
    data_dir = write_inputs(
        tmp_path / "input", **make_edge_case_tables() | {"rentals": nine_hours_of_trips}
    )
    assert preparation.station_split_sets(
        spark, data_dir, output_dir=output_dir
    ).isEmpty()
    assert not get_file_mtimes(output_dir)


def test_empty_split_marks_station_unusable(spark, awkward_dir):
    report_df = preparation.load_training_sets(
        spark, awkward_dir, period=Period.of("2020-01-01", "2022-06-01")
    )
    split_stats = {row.split: (row.n_rows, row.usable) for row in report_df.collect()}
    assert split_stats == {"train": (72, False), "val": (49, False), "test": (0, False)}


def test_future_covariates_are_scaled_by_saved_encoder(
    spark, awkward_dir, empty_dir, tmp_path, output_dir
):
    features.encode_hourly_features(spark, awkward_dir, output_dir=output_dir)
    future_only_dir = write_inputs(
        tmp_path / "input",
        future_covariates=make_edge_case_tables()["future_covariates"],
    )
    expected = run_reference_query(awkward_dir, "prepare_future_covariates")
    for data_dir in (future_only_dir, empty_dir):
        assert_same_rows(
            features.prepare_future_covariates(spark, data_dir, output_dir=output_dir),
            expected,
        )


def test_event_calendar_is_built_from_csv_files(spark, empty_dir, tmp_path, output_dir):
    (tmp_path / "holiday_list.csv").write_text(
        "holiday_name,holiday_date,bank_holiday\nChristmas,2016-12-25,1\n"
    )
    (tmp_path / "city_events.csv").write_text(
        "title,start_date,end_date,venue,latitude,longitude\n"
        'Fair,2022-05-01,tbc,"Green, North",51.5,-0.1\n'
        "Run,Cancelled,Cancelled,Park,51.5,-0.1\n"
    )
    calendar_df = features.event_calendar(
        spark, empty_dir, csv_dir=str(tmp_path), output_dir=output_dir
    )
    assert sorted(row[:4] for row in calendar_df.collect()) == [
        ("Christmas_Day", date(2016, 12, 25), date(2016, 12, 25), "City-wide"),
        ("Fair", date(2022, 5, 1), None, "Green, North"),
    ]


def test_parse_weather_readings_supports_custom_fields(spark, small_dir):
    readings_df = parse_weather_readings(
        load(spark, small_dir, "feed_documents"), {"wet": "precipitation"}
    )
    assert readings_df.columns == ["startdate", "wet"]
    assert not readings_df.where("wet > 0").isEmpty()


def test_every_event_day_option_expands_multi_day_events(spark, awkward_dir):
    period = Period.of("2022-03-27", "2022-03-27")
    features_df = features.build_raw_features(
        spark, awkward_dir, period=period, every_event_day=True
    )
    assert dict(features_df.groupBy("event_title").count().collect()) == {
        " fair ": 24,
        "": 24,
        "#1 Run": 24,
    }


def test_event_title_vocabulary_is_saved_in_sorted_order(
    spark, awkward_dir, output_dir
):
    features.event_title_one_hot(spark, awkward_dir, output_dir=output_dir)
    titles = sorted(
        set(
            run_reference_query(awkward_dir, "build_raw_features")["event_title"]
            .drop_null()
            .to_pylist()
        )
    )
    vocabulary_df = (
        Table(spark, f"{output_dir}/event_titles")
        .read()
        .select("position", "event_title")
    )
    assert sorted(vocabulary_df.collect()) == list(enumerate(titles))


def test_saved_ranges_invert_min_max_scaling(spark, awkward_dir, output_dir):
    scaled_df = series.next_hour_scaled(spark, awkward_dir, output_dir=output_dir)
    joined_df = scaled_df.join(
        Table(spark, f"{output_dir}/balance_ranges").read(), "station"
    )
    assert (
        joined_df.selectExpr(
            "max(abs(y_scaled * (y_max - y_min) + y_min - next_balance))"
        ).first()[0]
        < 1e-9
    )


def test_exported_matrix_is_pivoted_and_sorted_with_zero_row_sums(
    spark, awkward_dir, output_dir
):
    entries_pdf = as_pandas(
        cubes.export_balance_matrix(spark, awkward_dir, output_dir=output_dir),
        "station_code",
    )
    hours = []
    n_stations = entries_pdf.station_code.max() + 1
    for path in sorted(Path(output_dir).glob("balance_matrix/*/*.csv")):
        header, *rows = (line.split(",") for line in path.read_text().splitlines())
        assert header == ["startdate", *map(str, range(n_stations))]
        assert all(
            len(row) == len(header) and sum(map(int, row[1:])) == 0 for row in rows
        )
        hours += [at(row[0]) for row in rows]
    assert hours == sorted(
        set(run_reference_query(awkward_dir, "coded_od_cube")["startdate"].to_pylist())
    )
