"""Edge-case input tables for a small city. All rows, including the corrupted text, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

NAN, INF = float("nan"), float("inf")
IDA = "St. Ida's Row, Elm"
MILL = "Mill (North) & Weir, Ash"
QUAY = "Église Quay, Fen"
STATION_NAMES = [
    IDA,
    " st. ida's row, elm\t",
    MILL,
    QUAY,
    QUAY.upper(),
    "Oak-on-Sea 2nd , Fen’s End",
    'The "Old" Gate\\',
    "",
    "(.)",
    "total",
    "Two\nLines",
    "\U0001f6b2 Yard",
    "～ Yard",
]
EARLY_HEADER = "Rental Id,Duration,Bike Id,End Date,EndStation Id,EndStation Name,Start Date,StartStation Id,StartStation Name"
EBIKE_HEADER = '"Number","Start date","Start station","End station","Total duration","Total duration (ms)"'


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(rental_id, start, origin, destination, duration=600) -> tuple:
    """Build a rentals row, deriving each station ID from the length of the station name."""
    start_id, end_id = (
        None if name is None else len(name) % 5 for name in (origin, destination)
    )
    return (
        rental_id,
        duration,
        rental_id % 7 or None,
        start,
        end_id,
        destination,
        start,
        start_id,
        origin,
    )


def station(name, lat, lon, **properties) -> dict:
    additional_properties = [
        {"key": key, "value": value} for key, value in properties.items()
    ]
    return {
        "commonName": name,
        "lat": lat,
        "lon": lon,
        "additionalProperties": additional_properties,
    }


def _make_rentals() -> list[tuple]:
    rng = random.Random(7)

    def random_timestamp(start_date: str, days: int) -> datetime:
        day = rng.randrange(days)
        hour = rng.choice([8, 8, 9, 17, 23])
        second = rng.randrange(3600)
        return at(start_date) + timedelta(days=day, hours=hour, seconds=second)

    skewed_origins = [IDA] * 6 + STATION_NAMES
    durations = [None, -5, 0, 61, 900, 3599, 3600]
    start_times = [random_timestamp("2020-01-01", 1266) for _ in range(900)] + [
        random_timestamp("2022-06-20", 97) for _ in range(200)
    ]
    rows = [
        make_trip(
            rental_id,
            start,
            rng.choice(skewed_origins),
            rng.choice(STATION_NAMES),
            rng.choice(durations),
        )
        for rental_id, start in enumerate(start_times)
    ]
    boundary_times = [
        "1969-12-31 23:30",
        "1970-01-01",
        "2019-12-31 23:59:59",
        "2020-01-01",
    ]
    boundary_times += [
        "2022-03-27 01:30",
        "2022-10-30 01:30",
        "2022-06-21",
        "2022-09-24",
    ]
    boundary_times += [
        "2022-12-30 23:00",
        "2023-06-19 00:59:59",
        "2023-06-19 01:00",
        "2023-07-01",
    ]
    rows += [
        make_trip(2000 + index, at(text), MILL, QUAY)
        for index, text in enumerate(boundary_times)
    ]
    rows += [make_trip(3000, at("2021-12-31 23:10"), IDA, MILL)] * 140
    return rows + [
        make_trip(-(2**63), None, IDA, MILL),
        make_trip(2**63 - 1, at("2021-05-05 05:05"), None, MILL, 2**31 - 1),
        make_trip(4000, at("2021-05-05 05:05"), IDA, None),
        make_trip(4001, at("2021-05-05 05:05"), IDA, "Workshop Tarnlode"),
        make_trip(4002, at("2021-05-05 06:05"), "Loop", "Loop"),
        make_trip(4003, at("2023-06-16 06:05"), "Late Opener", IDA),
        make_trip(4004, at("2020-01-01 02:05"), "Early Closer", IDA),
    ]


def _make_early_line(rental_id, start, duration="600", name=f'"{IDA}"') -> str:
    return f'{rental_id},{duration},5,{start},1,"{MILL}",{start},2,{name}'


def _make_early_lines() -> list[str | None]:
    return [
        _make_early_line(1, "04/01/2020 00:10"),
        _make_early_line(1, "04/01/2020 00:10"),
        _make_early_line(3000, "29/03/2020 01:30:59"),
        EARLY_HEADER,
        "",
        None,
        _make_early_line(9001, "30/02/2020 10:00"),
        _make_early_line(9002, "04/01/2020 24:00"),
        _make_early_line(9003, "4/1/2020 10:00"),
        _make_early_line(9004, "04/01/2020 10:00:60"),
        _make_early_line(9005, "2020-01-04 10:00", "n/a"),
        _make_early_line(9006, " 04/01/2020 10:00"),
        _make_early_line("", "05/01/2020 10:00", " 6"),
        _make_early_line("1" * 19, "05/01/2020 10:00", "+6"),
        _make_early_line(-7, "05/01/2020 10:00", "1.0"),
        _make_early_line(9007, "06/01/2020 10:00", name='"The ""Old"" Gate\\"'),
        _make_early_line(9008, "06/01/2020 10:00", name='"cut off'),
        _make_early_line(9009, "06/01/2020 10:00", name='""'),
        _make_early_line(9010, "06/01/2020 10:00", name=" padded "),
        _make_early_line(9011, "06/01/2020 10:00", name='"a"b'),
        _make_early_line(9012, "06/01/2020 10:00", name="x,9"),
        _make_early_line(9013, "06/01/2020 10:00", name='""""'),
        _make_early_line("#1", "06/01/2020 10:00", name=" "),
        _make_early_line(9015, "06/01/2020 10:00", name='"Two\nLines"'),
        _make_early_line(9016, "06/01/2020 10:00", name="Return\r"),
        _make_early_line(9017, "06/01/2020 10:00", name='"Nul\0Byte"'),
        "1,2,3",
        _make_early_line(9014, "06/01/2020 10:00", name='"' + 'long, "" ' * 5000 + '"'),
    ]


def _make_landed_files() -> dict[str, list[tuple]]:
    ebike_lines = [
        '"1","2022-09-14 08:00","A, B","C","1m","-1999"',
        '"9100","2022-09-14 08:59:01","A, B","C","",""',
        '"9101","2022-09-14T08:00","A","C","1m","60999"',
        '"9102","2022-09-14 08:00","A","C","1m","609',
    ]
    reordered_header = (
        "START_DATE,end station name,,Start Station Name,duration_seconds"
    )
    files = [
        (" 01Log2020.csv", EARLY_HEADER, "2020-02-01", _make_early_lines()),
        ("02Log2022.csv\t\n", EBIKE_HEADER, "2022-12-31 23:59", ebike_lines),
        (
            "03Late.csv",
            reordered_header,
            "2023-01-01",
            [f'04/01/2020 00:20,"{MILL}",,"{IDA}",77', ",,,,"],
        ),
        (
            "04Log2023.CSV",
            EARLY_HEADER,
            "2021-01-01",
            [_make_early_line(9200, "04/01/2020 00:10")],
        ),
        (
            "05Log2023.csv",
            None,
            "2021-01-01",
            [_make_early_line(9201, "04/01/2020 00:10")],
        ),
        ("csv", "Ref,Secs", "2021-01-01", ["1,2"]),
        ("07Empty.csv", EARLY_HEADER, "2019-01-01", []),
    ]
    lines = [
        (file_id, line)
        for file_id, (*_, file_lines) in enumerate(files)
        for line in file_lines
    ]
    orphan_line = (99, _make_early_line(1, "04/01/2020 00:10"))
    return {
        "trip_files": [
            (file_id, name, header, at(landed_at))
            for file_id, (name, header, landed_at, _) in enumerate(files)
        ],
        "trip_lines": [
            (line_id, *line) for line_id, line in enumerate([*lines, orphan_line])
        ],
    }


def _make_polls() -> list[tuple]:
    def make_station_status(name, lat, lon, terminal, bikes, empty_docks) -> dict:
        properties = {
            "TerminalName": terminal,
            "NbBikes": bikes,
            "NbEmptyDocks": empty_docks,
            "NbDocks": "30",
            "NbEBikes": "1",
        }
        return station(name, lat, lon, **properties)

    def make_payload(*entries) -> str:
        return json.dumps(entries)

    duplicate_key_station = make_station_status(
        "Twice", 51.523811, -0.15, "7", "1", "2"
    )
    duplicate_key_station["additionalProperties"] += [
        {"key": "NbBikes", "value": "5"},
        {"key": "nbbikes", "value": "6"},
    ]
    duplicate_key_station["additionalProperties"] += [{"value": "8"}]
    latest_payload = make_payload(
        make_station_status(IDA.upper(), 51.6, -0.1, "001", "9", "9"),
        make_station_status(IDA, 51.51, -0.15, "001", "0", "12"),
        make_station_status(MILL, 51.51, -0.15, "002", "6", "0"),
        make_station_status(QUAY, 51.53, 0, "003", "4", "4"),
        make_station_status("total", "51.5", -0.3, "004", "1234567890", "-1"),
        make_station_status("", 91, 0.0, "5\n", "999999999", "999999999"),
        make_station_status(None, 51.5, -0.1, "6", "3", "3"),
        duplicate_key_station,
    )
    distant_station = make_station_status("Far", -89.9, 179.9, "8", "1", "")
    invalid_payloads = (
        None,
        "",
        "[]",
        latest_payload[:-9],
        latest_payload + " x",
        json.dumps(duplicate_key_station),
        "[{'lat':1}]",
    )
    polls = [
        ("2023-06-18 23:59", latest_payload),
        (
            "2023-06-18 23:01",
            make_payload(
                make_station_status(MILL, 1.0, 1.0, "002", "2", "4"), distant_station
            ),
        ),
        (
            "2023-06-18 22:00",
            make_payload(
                1,
                None,
                "text",
                [{}],
                {},
                make_station_status("Among Junk", 51.4, -0.2, "9", "2", "2"),
            ),
        ),
        (
            "2023-03-26 01:30",
            make_payload(
                make_station_status("Skipped Hour", 51.5015, -0.25, "10", "2", "2"),
                {"commonName": "Bare"},
            ),
        ),
        *(("2023-06-19", payload) for payload in invalid_payloads),
    ]
    rows = [
        (poll_id, at(polled_at), payload)
        for poll_id, (polled_at, payload) in enumerate(polls)
    ]
    return rows + rows[:1]


def _make_feed_documents() -> list[tuple]:
    days = "2019-12-31 2020-03-24 2020-03-25 2022-01-01 2022-03-27 2022-05-24 2023-01-01 2023-06-19".split()
    hours = [f"{day}T{hour:02d}:00" for day in days for hour in range(24)]
    hourly = {
        "time": [
            *hours,
            "2022-05-24T06:30",
            "2021-02-30T00:00",
            "2021-07-07T07:00",
            "2022-05-24 07:00",
            None,
        ],
        "temperature_2m": [
            None if index % 11 == 0 else index % 17 + index / 10
            for index in range(len(hours) + 9)
        ],
        "rain": [index % 3 for index in range(len(hours))],
        "snowfall": [0.0] * len(hours),
        "cloudcover": [None] * 100 + [50, 75],
        "windspeed_10m": [1.5] * 30 + ["NaN"],
    }
    revised_hourly = {
        "time": ["2020-03-25T08:00"] * 3,
        "temperature_2m": [-0.0, 0.0, -3],
        "rain": ["heavy", 9, None],
    }
    sun_times = {
        "sunrise": [*(f"{day}T06:00" for day in days), None, "2020-03-25T09:00"],
        "sunset": [f"{day}T18:00" for day in days[:-1]],
    }
    holidays = [
        {"title": "Moved", "date": "2023-01-02"},
        {"title": None, "date": "2022-01-01"},
        {"title": "Later", "date": "2024-01-01"},
        {"title": "Loose", "date": "2022-1-1"},
        {"title": "Both", "date": "2018-12-25"},
        None,
    ]
    payloads = [
        ("weather_hourly", json.dumps({"hourly": hourly})),
        ("weather_hourly", json.dumps({"hourly": revised_hourly})),
        ("weather_hourly", json.dumps({"hourly": hourly})[:-1]),
        ("weather_hourly", json.dumps({"hourly": hourly}) + "}"),
        ("weather_hourly", '{"error":true}'),
        ("sun_daily", json.dumps({"daily": sun_times})),
        ("sun_daily", None),
        ("other", json.dumps({"hourly": hourly, "daily": sun_times})),
        (
            "bank_holidays",
            json.dumps(
                {
                    "england-and-wales": {"events": holidays},
                    "isles": {"events": holidays},
                }
            ),
        ),
    ]
    return [
        (document_id, feed, at("2023-07-01"), payload)
        for document_id, (feed, payload) in enumerate(payloads)
    ]


def _make_city_events() -> list[tuple]:
    fair = ("Fair", "2020-03-25", "2020-03-27", "Green", "51.51", "-0.15")
    zone_coords = [
        ("51.53", "-0.10"),
        ("51.53", "-0.30"),
        ("51.49", "-0.15"),
        ("51.54", "0.01"),
        ("51", "0"),
    ]
    edge_case_coords = [
        ("51.505", "-0.101342"),
        ("City-wide", "x"),
        ("51.51", "-0,15"),
        (" 51.51", "-0.15"),
        ("5e1", "0"),
        ("", ""),
    ]
    return [
        fair,
        fair,
        *(
            (f"Show {index % 3}", "2022-05-24", "tbc", "Hall", *coords)
            for index, coords in enumerate(zone_coords + edge_case_coords)
        ),
        (
            " fair ",
            "2022-03-26",
            "2022-03-28",
            'The "Barn",\nUpstairs\\',
            "51.51",
            "-0.15",
        ),
        ("", "2022-03-27", "2021-01-01", " ", "51.51", "-0.15"),
        ("#1 Run", "2022-03-27", "", "A\r\nB", "51.51", "-0.15"),
        ("Off", "Cancelled", "Cancelled", "Hall", "51.51", "-0.15"),
        ("No Venue", "2022-05-24", "2022-05-24", None, "51.51", "-0.15"),
    ]


def _make_future_covariates() -> list[dict]:
    conflicting_rows = [
        {
            "temperature": 40.0,
            "rainfall": NAN,
            "daytime": "daytime",
            "event_latitude": "City-wide",
            "strike": "",
        },
        {
            "temperature": 12.5,
            "rainfall": NAN,
            "event_latitude": "51.51",
            "event_longitude": "-0.15",
        },
        {
            "temperature": None,
            "rainfall": 0.25,
            "event_latitude": "51.51",
            "new_line": True,
        },
    ]
    return [
        *({"startdate": at("2023-06-19 08:00"), **row} for row in conflicting_rows),
        {
            "startdate": at("2024-03-31 01:00"),
            "temperature": -7.0,
            "lockdown": True,
            "school_holidays": "spring",
        },
        {"startdate": at("2023-06-19 09:30:00.000001")},
        {"startdate": None, "temperature": 1.0},
    ]


def _make_model_files() -> list[tuple]:
    saved_at = at("2023-06-10")
    training_end = at("2023-03-20 10:45")
    ida_slug = "st_idas_row__elm"
    mill_slug = "mill_north__weir__ash"
    return [
        (f"models/1-{ida_slug}.pkl", saved_at, training_end, 9.0, [9.0]),
        (
            f"models/2-{ida_slug}.pkl",
            saved_at,
            training_end,
            -0.25,
            [1.5, -2.0, 0.125, 0.0, 1.0],
        ),
        (f"params/3-{ida_slug}.pickle", at("2023-06-11"), None, None, None),
        (
            f"models/1-{mill_slug}.tar.gz",
            saved_at,
            at("2023-06-18 23:00"),
            0.1,
            [0.7, -0.75],
        ),
        (
            "models/1-église_quay__fen.pkl",
            saved_at,
            at("2023-01-10 23:00"),
            0.0,
            [3.5, -3.5],
        ),
        ("models/1-twice.pkl", saved_at, at("2023-01-10 22:00"), 0.0, [1.0]),
        ("models/1-.pkl", saved_at, at("2019-12-30"), 1.0, [0.0]),
        ("models/1-late_opener.pkl", saved_at, at("2024-01-01"), 1.0, [0.0]),
        ("models/1-total.pkl", at("2023-01-01"), training_end, 1.0, [0.0]),
        ("models/0-total.pkl", saved_at, training_end, NAN, [0.0]),
        ("models/1-loop.pkl", saved_at, training_end, 0.0, []),
        ("models/1-early_closer.pkl", saved_at, None, 0.0, [1.0]),
        ("models/1-a-b.pkl", saved_at, training_end, 0.0, [None, 1.0]),
        ("models/1-c.pkl", saved_at, training_end, 0.0, [-INF]),
        ('models/no"hyphen', saved_at, training_end, 1e-9, [1e20]),
    ]


def _make_requests() -> list[tuple]:
    station_names = [IDA, f" {MILL.lower()} ", QUAY, "Nowhere", "", None]
    times = map(
        at,
        [
            "2023-06-19 08:55",
            "2023-06-19",
            "2023-06-21 03:00",
            "2023-06-25 23:59",
            "2020-01-01",
        ],
    )
    return [
        (request_id, *request)
        for request_id, request in enumerate(
            product(station_names, station_names, [*times, None])
        )
    ]


def _make_holiday_list() -> list[tuple]:
    return [
        ("Christmas", date(2018, 12, 25), 1),
        ("christmas", date(2014, 12, 25), 1),
        (None, date(2015, 1, 1), 1),
        ("Old", date(2013, 12, 31), 1),
        ("Workday", date(2016, 2, 2), 0),
        ("Undated", None, 1),
        ("Unsure", date(2016, 2, 2), None),
    ]


def make_edge_case_tables() -> dict[str, list]:
    spring_date = date(2020, 3, 25)
    return {
        "rentals": _make_rentals(),
        **_make_landed_files(),
        "station_polls": _make_polls(),
        "feed_documents": _make_feed_documents(),
        "holiday_list": _make_holiday_list(),
        "city_events": _make_city_events(),
        "school_breaks": [
            (spring_date, "spring"),
            (spring_date, "spring"),
            (date(2022, 1, 1), None),
            (None, "undated"),
        ],
        "strike_days": [
            (spring_date, "rail"),
            (spring_date, None),
            (date(2022, 5, 24), "bus"),
        ],
        "future_covariates": _make_future_covariates(),
        "model_files": _make_model_files(),
        "trip_requests": _make_requests(),
    }
