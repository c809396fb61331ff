"""Test against hand-calculated results. All input data, including the malformed JSON, is synthetic."""

import json
from datetime import date

import pytest

from spokeflow.periods import Period
from spokeflow.plans import features, forecasting, series, serving, stations, trips
from tests.awkward import at, station, make_trip
from tests.support import write_inputs


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_route_durations(spark, tmp_path):
    rides = [
        ("A", "B", 100),
        (" a", "b.", 301),
        ("A", "B", 0),
        ("A", "B", 3600),
        ("A", "B", None),
        ("B", "A", 3599),
    ]
    rides += [("A", "A", duration) for duration in (5, 5, 900)]
    data_dir = write_inputs(
        tmp_path, rentals=[make_trip(1, at("1999-01-01"), *ride) for ride in rides]
    )
    expected = [("a", "a", 3, 5), ("a", "b", 2, 200.5), ("b", "a", 1, 3599)]
    assert collect_sorted_rows(trips.route_durations(spark, data_dir)) == expected


def test_ambiguous_station_name_drops_flows_only_in_affected_direction(spark, tmp_path):
    eight_am = at("2021-05-01 08:00")
    nine_am = at("2021-05-01 09:00")
    rides = [
        (eight_am, "Elm", "Oak"),
        (eight_am, "ELM", "Oak"),
        (nine_am, "Oak", "Elm"),
        (at("2019-01-01"), "OAK", "Elm"),
    ]
    data_dir = write_inputs(tmp_path, rentals=[make_trip(1, *ride) for ride in rides])
    expected = [(eight_am, "oak", 2), (nine_am, "elm", 1), (nine_am, "oak", -1)]
    assert (
        collect_sorted_rows(trips.net_balance_unique_names(spark, data_dir)) == expected
    )


def test_required_bikes_and_docks_at_midnight(spark, tmp_path):
    rides = [(7, "A", "B")] * 2 + [(12, "B", "A")] * 5 + [(18, "A", "B")]
    data_dir = write_inputs(
        tmp_path,
        rentals=[
            make_trip(1, at(f"2021-05-01 {hour:02d}:00"), *route)
            for hour, *route in rides
        ],
    )
    required_df = series.required_bikes_and_docks(
        spark, data_dir, period=Period.of("2021-05-01", "2021-05-01T23")
    )
    assert collect_sorted_rows(required_df) == [
        ("a", date(2021, 5, 1), 2, 3, 2),
        ("b", date(2021, 5, 1), 3, 2, -2),
    ]


def test_seasonal_decomposition(spark, tmp_path):
    rentals = [
        make_trip(1, at(f"2021-05-0{day}"), "A", "B")
        for day, n in enumerate([3, 0, 5, 2, 11], 1)
        for _ in range(n)
    ]
    period = Period.of("2021-05-01", "2021-05-05")
    components_df = series.seasonal_decomposition(
        spark, write_inputs(tmp_path, rentals=rentals), period=period, season_days=2
    )
    # The detrended values are -2, 2 and -3, giving seasonal means of 2 and -2.5, which average -0.25.
    assert [row[2:] for row in collect_sorted_rows(components_df)] == [
        (3, None, 2.25, None),
        (0, 2, -2.25, 0.25),
        (5, 3, 2.25, -0.25),
        (2, 5, -2.25, -0.75),
        (11, None, 2.25, None),
    ]


def test_rolling_backtest(spark, tmp_path):
    rentals = [
        make_trip(1, at(f"2021-05-0{day} 03:00"), "A", "B")
        for day, n in ((1, 1), (2, 2), (3, 6))
        for _ in range(n)
    ]
    rentals.append(make_trip(2, at("2021-05-02 23:00"), "B", "A"))
    period = Period.of("2021-05-01", "2021-05-03T03")
    data_dir = write_inputs(tmp_path, rentals=rentals)
    # The cutoffs are hours 48 and 49, with net balances of -1 and 0 at B. The target values are 0 and 6.
    metrics_df = forecasting.rolling_backtest(
        spark, data_dir, period=period, station="b", start_percent=92
    )
    assert collect_sorted_rows(metrics_df, "model", "n_forecasts", "mae", "rmse") == [
        ("hour_mean", 2, 2.25, pytest.approx((4.5**2 / 2) ** 0.5)),
        ("naive_1", 2, 3.5, pytest.approx((37 / 2) ** 0.5)),
        ("naive_24", 2, 2, pytest.approx(8**0.5)),
    ]


@pytest.fixture(scope="module")
def street_dir(tmp_path_factory):
    """Write inputs for four stations at one longitude, each with noon availability and a repeating hourly forecast."""
    station_specs = {
        "Dry": (1, 3, [-1.5, 0.25]),
        "Idle": (0, 4, [0.0]),
        "Full": (2, 2, [1.5]),
        "Far": (9, 9, [0.0]),
    }
    payload = [
        station(
            name,
            51.5 + index**2 / 1000,
            0.0,
            TerminalName=str(index),
            NbBikes=str(bikes),
            NbEmptyDocks=str(free_docks),
        )
        for index, (name, (bikes, free_docks, _)) in enumerate(station_specs.items())
    ]
    noon = at("2023-06-18 12:00")
    return write_inputs(
        tmp_path_factory.mktemp("street"),
        station_polls=[(1, at("2023-06-18 12:30"), json.dumps(payload))],
        model_files=[
            (
                f"models/20230618-120000-{name.lower()}.pkl",
                noon,
                noon,
                0.0,
                station_specs[name][2],
            )
            for name in station_specs
        ],
        rentals=[make_trip(1, at("2021-05-01"), "Dry", "Full", 1800)],
        trip_requests=[
            (1, "dry", "FULL", at("2023-06-18 13:40")),
            (2, "Far", "Idle", at("2023-06-18 13:40")),
        ],
    )


def test_predicted_availability_is_clamped_between_zero_and_capacity(spark, street_dir):
    availability_df = serving.predicted_availability(spark, street_dir, hours=3).filter(
        "station IN ('dry', 'full')"
    )
    assert collect_sorted_rows(
        availability_df.selectExpr(
            "station", "hour(startdate) AS hour", "bikes", "free_docks"
        )
    ) == [
        ("dry", 13, 0, 4),
        ("dry", 14, 0.25, 3.75),
        ("dry", 15, 0, 4),
        ("full", 13, 3.5, 0.5),
        ("full", 14, 4, 0),
        ("full", 15, 4, 0),
    ]


def test_suggests_nearest_available_station_for_infeasible_trips(spark, street_dir):
    plans = collect_sorted_rows(
        serving.plan_trips(spark, street_dir),
        "request_id",
        "duration",
        "bikes",
        "free_docks",
        "feasible",
    )
    assert plans == [(1, 1800, 0, 0, False), (2, None, 9, 4, True)]
    assert collect_sorted_rows(serving.alternative_stations(spark, street_dir)) == [
        (
            1,
            "destination",
            "full",
            at("2023-06-18 14:00"),
            "idle",
            pytest.approx(333.6, abs=0.1),
            4,
        ),
        (
            1,
            "origin",
            "dry",
            at("2023-06-18 13:00"),
            "full",
            pytest.approx(444.8, abs=0.1),
            3.5,
        ),
    ]


def test_station_readings_require_valid_json_array_but_tolerate_invalid_entries(
    spark, tmp_path
):
    valid_entry = json.dumps(station("Good", 51.5, "-0.1", NbBikes="3"))
    irregular_entry = '{"commonName":"z","id":1,"id":2,"lat":1,"lat":2,"additionalProperties":[5,{"key":"NbBikes","value":"4"}]}'
    mixed_payload = f" [{valid_entry},7,{json.dumps(valid_entry)},[{valid_entry}],{irregular_entry}]"
    payloads = [
        f'[{valid_entry}],"error":"x"',
        f"[{valid_entry}]]",
        json.dumps(f"[{valid_entry}]"),
        mixed_payload,
    ]
    data_dir = write_inputs(
        tmp_path,
        station_polls=[(n, at("2023-06-18"), text) for n, text in enumerate(payloads)],
    )
    readings = collect_sorted_rows(
        stations.station_readings(spark, data_dir),
        "poll_id",
        "station_name",
        "lat",
        "lon",
        "bikes",
    )
    assert readings == [(3, "Good", 51.5, None, 3), (3, "z", 2, None, 4)]


def test_hourly_weather_parses_non_numeric_json_values_as_null(spark, tmp_path):
    hourly = {
        "time": [f"2022-03-01T0{hour}:00" for hour in range(4, 8)],
        "temperature_2m": [True, "7.5", 3, [1]],
    }
    weather_json = json.dumps({"hourly": hourly})
    sun_times = {"sunrise": ["2022-03-01T06:00"], "sunset": ["2022-03-01T07:00"]}
    payloads = [
        ("weather_hourly", weather_json),
        ("weather_hourly", weather_json + ',"x":1'),
    ]
    payloads.append(("sun_daily", json.dumps({"daily": sun_times})))
    documents = [
        (n, feed, at("2022-03-02"), payload)
        for n, (feed, payload) in enumerate(payloads)
    ]
    weather_df = features.hourly_weather(
        spark, write_inputs(tmp_path, feed_documents=documents)
    )
    expected = [
        (4, None, "nighttime"),
        (5, None, "nighttime"),
        (6, 3, "daytime"),
        (7, None, "nighttime"),
    ]
    assert (
        collect_sorted_rows(
            weather_df.selectExpr("hour(startdate) AS hour", "temperature", "daytime")
        )
        == expected
    )
