"""Approximate aggregations stay within their documented error bounds."""

import numpy as np

from spokeflow.plans import trips
from tests.support import as_pandas, run_reference_query, run_sql


def test_duration_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    durations = (
        run_sql(data_dir, "SELECT start_station_name, duration FROM rentals")
        .to_pandas()
        .dropna()
    )
    estimates = as_pandas(
        trips.approx_duration_quartiles(spark, data_dir), "startstation"
    )
    for row, (station, group) in zip(
        estimates.itertuples(), durations.groupby("start_station_name"), strict=True
    ):
        assert (row.startstation, row.trips) == (station, len(group))
        sorted_durations = np.sort(group.duration)
        ranks = np.arange(1, len(group) + 1)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (
                estimate
                in sorted_durations[
                    np.abs(ranks - quantile * len(group)) <= 0.002 * len(group) + 1
                ]
            )


def test_cube_sizes_are_within_three_percent(spark, data_dir):
    completed_trips = run_reference_query(data_dir, "counted_trips").to_pandas()
    trips_by_month = completed_trips.groupby(
        completed_trips.startdate.dt.to_period("M").dt.start_time.dt.date
    )
    estimates = as_pandas(trips.approx_cube_sizes(spark, data_dir), "month_start")
    for row, (month, group) in zip(estimates.itertuples(), trips_by_month, strict=True):
        routes = list(zip(group.startstation, group.endstation))
        distinct_values = [
            {*group.startstation, *group.endstation},
            set(group.startdate),
            set(routes),
            set(zip(routes, group.startdate)),
        ]
        assert (row.month_start, row.trips) == (month, len(group))
        np.testing.assert_allclose(
            [row.stations, row.hours, row.routes, row.cells],
            list(map(len, distinct_values)),
            rtol=0.03,
        )
