"""Regression tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from spokeflow.catalog import get_jobs
from spokeflow.operators.broadcasts import broadcast_hourly_matrix, with_join_hint
from spokeflow.operators.cube import TripCube
from spokeflow.periods import Period
from spokeflow.plans.trips import load_completed_trip_counts

# Maximum number of shuffles allowed between the trip history scan and each job's result.
SHUFFLE_COUNTS = {
    "hourly_od_counts": 1,
    "approx_cube_sizes": 1,
    "station_hourly_flows": 2,
    "station_hourly_series": 2,
    "rolling_balance_stats": 2,
    "robust_scaled_departures": 2,
    "seasonal_decomposition": 2,
    "required_bikes_and_docks": 2,
    "balance_pacf": 2,
    "fourier_forecast": 2,
    "rolling_backtest": 2,
    "route_durations": 2,
    "top_stations": 3,
    "forecast_chart_rows": 3,
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_trips_are_pruned_and_aggregated_before_first_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(get_jobs()[name](spark, small_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") <= SHUFFLE_COUNTS[name]
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert plan.count("rentals.parquet") == 1
    assert "bike_id" not in plan
    assert "IsNotNull(start_station_name)" in plan
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert not re.search(
        r"Condition : .*translate\(", plan
    ), "names are cleaned once per trip"


def test_period_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    assert "GreaterThanOrEqual(start_date,2022-06-21" in plan_of(
        get_jobs()["summer_od_counts"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name, parser",
    [
        ("canonical_trips", "concat(csv_line"),
        ("station_readings", "from_json(StructField(all,MapType(StringType,Array"),
    ],
)
def test_text_is_parsed_once(spark, small_dir, plan_of, name, parser):
    assert plan_of(get_jobs()[name](spark, small_dir)).count(parser) == 1


def test_nearest_stations_uses_equi_joins(spark, small_dir, plan_of):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        plan_of(get_jobs()["nearest_stations"](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "max_rows, join", [(10**4, "BroadcastHashJoin"), (10**8, "SortMergeJoin")]
)
def test_join_hint_broadcasts_only_small_tables(spark, plan_of, max_rows, join):
    assert join in plan_of(
        spark.range(10**9).join(with_join_hint(spark.range(5), max_rows), "id")
    )


def test_broadcast_rejects_oversized_covariates(spark):
    with pytest.raises(ValueError, match="too large"):
        broadcast_hourly_matrix(
            spark.range(0), list("abcdefghij"), Period.of("1800-01-01", "2020-01-01")
        )


def test_cube_does_not_rescan_source_trips(spark, small_dir):
    cube = TripCube.of(load_completed_trip_counts(spark, small_dir, None))
    for df in (
        cube.cells(),
        cube.balance_matrix(),
        get_jobs()["od_matrix_at_hour"](spark, small_dir),
    ):
        assert not any("rentals" in path for path in df.inputFiles())
