"""Tests comparing operators that avoid single-partition stages or cross joins with naive implementations."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from spokeflow.operators import flows
from spokeflow.operators.cube import TripCube
from spokeflow.operators.neighbours import nearest_neighbours
from spokeflow.operators.ordering import add_row_index
from spokeflow.operators.quantiles import ValueRange, exact_quantiles
from spokeflow.operators.series import StationSeries, daily_balance_arrays
from spokeflow.operators.windows import daily_swings, with_preceding_rows
from spokeflow.periods import Period
from tests.awkward import at
from tests.support import as_pandas


def routes(spark, *rows):
    return spark.createDataFrame(
        [(at(time), *rest) for time, *rest in rows], flows.ROUTE_COUNT_SCHEMA
    )


def test_row_index_is_contiguous_across_range_partitions(spark):
    keys_df = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("key")
    )
    indexed_df, n_rows = add_row_index(keys_df, "key", "code")
    assert len(indexed_df.inputFiles()) > 1
    assert (
        list(as_pandas(indexed_df, "key").code)
        == list(range(n_rows))
        == list(range(60_000))
    )


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(4)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    columns = {
        "wide": rng.integers(-(2**63), 2**63 - 1, 5000),
        "clustered": np.append(rng.integers(0, 10**5, 4999), 2**62),
        "hot": np.where(rng.random(5000) < 0.4, 7, rng.integers(-50, 50, 5000)),
        "constant": np.full(5000, -3),
    }
    value_ranges = [
        ValueRange(name, int(values.min()), int(values.max()), 5000)
        for name, values in columns.items()
    ]
    quantiles = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), value_ranges, probabilities
    )
    for name, values in columns.items():
        assert_allclose(quantiles[name], np.quantile(values, probabilities), rtol=1e-12)


def test_nearest_neighbours_are_exact_for_dense_clusters_poles_and_antimeridian(spark):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [
            rng.normal([51.5, -0.1], 0.02, (200, 2)),
            rng.normal([51.5, -0.1], 1e-7, (30, 2)),
            np.tile([51.501, -0.1], (120, 1)),
            [[90, 0], [89.999, 170], [0, 180], [0, -179.999], [-60, 30]],
        ]
    )
    names = [f"s{i:03d}" for i in range(len(points))]
    stations_df = spark.createDataFrame(
        pa.table([names, *points.T], ["station", "lat", "lon"])
    )
    neighbours_pdf = as_pandas(nearest_neighbours(stations_df, 5), "station", "place")

    lat, lon = np.radians(points).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    distances = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) + np.diag(
        [np.inf] * len(points)
    )
    nearest_indices = np.argsort(distances.round(3), axis=1, kind="stable")[:, :5]
    assert list(neighbours_pdf.neighbour) == [
        names[index] for index in nearest_indices.ravel()
    ]
    assert_allclose(
        neighbours_pdf.distance_m,
        np.take_along_axis(distances, nearest_indices, 1).ravel(),
        atol=1e-6,
    )


def test_windows_span_block_boundaries(spark):
    input_df = spark.range(2500).selectExpr(
        "id AS position", "nullif(id, 1023) AS value"
    )
    windows_pdf = as_pandas(
        with_preceding_rows(input_df, ["value"], 3, "before"), "position"
    )
    values = np.where(np.arange(2500) == 1023, np.nan, np.arange(2500))
    assert_allclose(
        [np.concatenate(window) for window in windows_pdf.before],
        [values[i : i + 3] for i in range(2497)],
    )


def test_fullest_time_ranks_by_distinct_routes_not_trip_count(spark):
    one_route = [("2022-01-01 08:00", "A", "B", 1)] * 9
    two_routes = [
        (time, origin, "B", 1)
        for time in ("2022-01-01 10:00", "2022-01-01 09:00")
        for origin in "AC"
    ]
    assert TripCube.of(routes(spark, *one_route, *two_routes)).fullest_time() == at(
        "2022-01-01 09:00"
    )


def test_station_series_supports_partial_days(spark):
    times = (
        "2022-03-26 21:59",
        "2022-03-26 22:00",
        "2022-03-27 01:30",
        "2022-03-27 03:00",
    )
    counts_df = routes(
        spark, *((time, "A", "B", n_trips) for n_trips, time in enumerate(times, 1))
    )
    period = Period.of("2022-03-26T22", "2022-03-27T02")
    series = StationSeries.from_sheets(
        daily_balance_arrays(counts_df, period), period
    ).only("a")
    hourly_df = (
        series.rows(before=-1, after=2)
        .orderBy("t")
        .select(F.hour("startdate"), "balance", "before", "after")
    )
    assert hourly_df.collect() == [
        (22, -2, None, 0),
        (23, 0, -2, -3),
        (0, 0, 0, 0),
        (1, -3, 0, None),
        (2, 0, -3, None),
    ]
    assert [row[2:] for row in daily_swings(series).orderBy("trip_date").collect()] == [
        (2, 0, -2),
        (3, 0, -3),
    ]
    with pytest.raises(ValueError):
        series.holdout(Period.of("2022-03-27", "2022-03-28"))


def test_pivot_balances_returns_one_column_per_station(spark):
    counts_df = routes(
        spark, ("2022-01-01 08:10", "A", "B", 2), ("2022-01-01 09:10", "C", "a ", 1)
    )
    pivoted_df = flows.pivot_balances(flows.net_balance(counts_df), ["a", "b"]).orderBy(
        "startdate"
    )
    assert pivoted_df.select("a", "b").collect() == [(-2, 2), (1, 0)]
