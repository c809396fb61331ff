"""Unit tests for column functions. The malformed inputs are synthetic."""

import csv
import re
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokeflow.functions import names, parsing, times, vectors
from spokeflow.functions.geography import haversine_distance_m, zone_area, zone_name
from spokeflow.operators.clock_times import with_time_parts
from spokeflow.operators.scaling import min_max_scaler, robust_scaler
from spokeflow.periods import HISTORY, TEST, VALIDATION, Period
from tests.awkward import at


def assert_maps(spark, column_fn, cases: dict) -> None:
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


def test_station_key_normalises_names_and_preserves_accents(spark):
    cases = {
        "St. Ida's Row, Elm": "st_idas_row__elm",
        "\t ST. IDA'S ROW, ELM\r\n": "st_idas_row__elm",
        "Église-Quay (2) & Fen’s": "église-quay_2__fen’s",
        "(.)": "",
        None: None,
    }
    assert_maps(spark, names.station_key, cases)


def test_station_title_capitalises_every_word(spark):
    cases = {
        "st_idas_row__elm": "St Idas Row, Elm",
        "oak-on-sea_2nd___é": "Oak-On-Sea 2Nd,  É",
        "": "",
    }
    assert_maps(spark, names.station_title, cases)


def test_model_file_station_extracts_name_after_last_hyphen(spark):
    assert_maps(
        spark,
        names.model_file_station,
        {"models/1-2-oak-end.tar.gz": "end", "models/x": "models/x"},
    )


def test_numeric_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys(["", " 1", "1\n", "+1", "1e3", "1,5", "٣"])
    assert_maps(
        spark,
        parsing.parse_integer,
        {"-007": -7, "9" * 18: 10**18 - 1, "9" * 19: None, **invalid_cases},
    )
    assert_maps(
        spark,
        parsing.parse_count,
        {"007": 7, "-1": None, "9" * 10: None, **invalid_cases},
    )
    assert_maps(
        spark,
        parsing.parse_decimal,
        {"-0.5": -0.5, "51": 51.0, ".5": None, "5.": None, **invalid_cases},
    )


def test_parses_day_first_and_year_first_timestamps(spark):
    cases = {
        "02/03/2020 04:05": at("2020-03-02 04:05"),
        "2020-03-29 01:30:59": at("2020-03-29 01:30:59"),
        **dict.fromkeys(
            [
                "30/02/2020 10:00",
                "02/03/2020 24:00",
                "2/3/2020 04:05",
                "2020-03-02",
                "2020-03-02T04:05",
            ]
        ),
    }
    assert_maps(spark, parsing.parse_trip_time, cases)
    assert_maps(
        spark,
        parsing.parse_date,
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020-2-1": None},
    )


def test_split_csv_matches_csv_reader_and_rejects_malformed_lines(spark):
    lines = [
        "".join(tokens)
        for length in range(1, 8)
        for tokens in product(["end", ",", '"'], repeat=length)
    ]
    fields = parsing.split_csv("line")
    parsed_cols = parsing.csv_field_count(fields), F.transform(
        fields, parsing.csv_value
    )
    parsed_df = spark.createDataFrame(pa.table({"line": lines})).select(
        "line", *parsed_cols
    )
    for line, field_count, values in parsed_df.collect():
        if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', f"{line},"):
            assert values[:field_count] == [
                value or None for value in next(csv.reader([line]))
            ], line
        else:
            assert field_count is None, line


def test_parse_json_rejects_malformed_documents_and_nulls_type_mismatches(spark):
    cases = {
        "[1, 2]": [1.0, 2.0],
        '[1, "x", 3]': [1.0, None, 3.0],
        "[1, 2": None,
        "[1] [2]": None,
        "{}": None,
    }
    invalid = [
        '[1],"x":1',
        '[1],"x":null',
        '[1],"body":[2]',
        '[1],"complete":true}',
        "[1]}}",
        '"[1]"',
        "['1']",
        "",
    ]
    assert_maps(
        spark,
        lambda text: parsing.parse_json(text, "array<double>"),
        cases | dict.fromkeys(invalid),
    )


def test_with_time_parts_ignores_utc_offset(spark):
    valid = [
        "2022-03-27 01:30:05+01:00",
        "2022-03-27T01:30:05Z",
        "2022-03-27 01:30:05-0530",
        "2022-03-27 01:30:05",
    ]
    invalid = [
        None,
        "",
        "2022-02-30 01:30:05",
        "2022-03-27 01:30:05 CET",
        "2022-03-27",
        "2022-03-27 24:00:00",
    ]
    rows = with_time_parts(
        spark.createDataFrame(pa.table({"seen": valid + invalid})), "seen"
    ).collect()
    assert [row[1:] for row in rows] == [
        (at("2022-03-27 01:30:05"), 2022, 3, 27, 1, 30, 5, 6)
    ] * 4 + [(None,) * 8] * 6


def test_hour_functions_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    timestamps = (
        "2022-03-27 01:30",
        "2022-07-01 00:00",
        "2022-10-30 01:59:59.9",
        "1969-12-31 23:59:59.5",
    )
    cases = {text: at(text[:13]) for text in timestamps}
    assert_maps(spark, lambda text: times.floor_hour(text.cast("timestamp_ntz")), cases)
    dst_cases = {"2022-03-27 00:00": [datetime(2022, 3, 27, hour) for hour in range(3)]}
    assert_maps(
        spark,
        lambda text: times.hourly_sequence(text.cast("timestamp_ntz"), 3),
        dst_cases,
    )


def test_zone_boundaries_are_exclusive(spark):
    cases = {
        (51.51, -0.15): ("Central", "1"),
        (51.53, -0.10): ("North", "2"),
        (51.5012, -0.30): ("West", "3"),
        (51.49, -0.15): ("South_West", "4"),
        (51.54, 0.01): ("East", "5"),
        (51.00, 0.00): ("South_East", "6"),
        (51.523811, -0.15): ("Other", "Other"),
        (None, -0.15): ("Other", "Other"),
    }
    points_df = spark.createDataFrame(list(cases), "lat double, lon double")
    assert points_df.select(
        zone_name("lat", "lon"), zone_area("lat", "lon")
    ).collect() == list(cases.values())


def test_haversine_distance_between_antipodal_points(spark):
    (distance,) = (
        spark.range(1)
        .select(haversine_distance_m(*map(F.lit, (10.0, 20.0, -10.0, -160.0))))
        .first()
    )
    assert distance == pytest.approx(20_015_086.8)


def test_dense_vector_fills_missing_indices_with_zero(spark):
    sparse_df = spark.sql(
        "VALUES (0, 4, 7), (0, 1, 5), (1, 0, 3), (1, 5, 2), (2, NULL, 9)"
    ).toDF("row", "at", "value")
    dense_df = sparse_df.groupBy("row").agg(vectors.dense_vector("at", "value", 6))
    assert dict(dense_df.collect()) == {
        0: [0, 5, 0, 0, 7, 0],
        1: [3, 0, 0, 0, 0, 2],
        2: [0] * 6,
    }


def test_scalers_are_invertible_and_handle_constant_input(spark):
    ranges_df = spark.sql("VALUES (-4, 6, 1), (3, 3, 3)").toDF("low", "high", "value")
    scaler = min_max_scaler("low", "high")
    assert ranges_df.select(
        scaler.scale("value"), scaler.unscale(scaler.scale("value"))
    ).collect() == [(0.5, 1), (0, 3)]
    assert spark.range(4).agg(
        *robust_scaler("id"), *robust_scaler(F.lit(7))
    ).first() == (1.5, 1.5, 7, 1)


def test_periods_count_wall_clock_hours():
    assert (
        HISTORY.n_hours,
        HISTORY.index_of(VALIDATION.first),
        VALIDATION.n_hours,
    ) == (30_361, 26_280, 3_984)
    assert (TEST.n_hours, HISTORY.n_days, HISTORY.n_months) == (97, 1_266, 42)
    assert Period.parse(str(VALIDATION)) == VALIDATION


@pytest.mark.parametrize(
    "first", ["2020-01-03", "2020-01-01T00:30", "2020-01-01T00:00+01:00"]
)
def test_period_rejects_invalid_bounds(first):
    with pytest.raises(ValueError):
        Period.of(first, "2020-01-02")
