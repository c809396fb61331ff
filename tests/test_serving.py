"""Test forecast exports and model serving, from deployment to trip planning."""

import json
from pathlib import Path

import pytest

from spokeflow.periods import Period
from spokeflow.plans import forecasting, serving
from spokeflow.sources.inputs import SCHEMAS
from spokeflow.sources.model_store import ModelStore
from tests.awkward import IDA, MILL, at, make_trip
from tests.support import (
    as_pandas,
    assert_same_rows,
    run_reference_query,
    write_inputs,
    get_file_mtimes,
)


def test_exported_json_matches_forecasts(spark, data_dir, output_dir):
    published = as_pandas(
        serving.export_forecast_json(spark, data_dir, output_dir=output_dir), "station"
    )
    forecasts = (
        run_reference_query(data_dir, "predict_station_balance")
        .to_pandas()
        .sort_values("step")
    )
    for row, (station, expected) in zip(
        published.itertuples(), forecasts.groupby("station"), strict=True
    ):
        assert json.loads(row.document) == {
            "columns": [station],
            "index": list(expected.startdate.dt.strftime("%Y-%m-%dT%H:%M:%S.000")),
            "data": [[forecast] for forecast in expected.forecast],
        }
        assert (row.station, row.first_hour, row.last_hour) == (
            station,
            *expected.startdate.iloc[[0, -1]],
        )
        assert list(row.first_day) == list(expected.forecast[:24])
    files = Path(output_dir).glob("forecast_documents/*/part-*")
    assert sorted(
        line for path in files for line in path.read_text("utf-8").splitlines()
    ) == sorted(published.document)


def test_evaluations_are_appended_to_run_log(spark, awkward_dir, output_dir):
    for _ in range(2):
        scores = serving.evaluate_saved_models(
            spark, awkward_dir, station="st_idas_row__elm", output_dir=output_dir
        )
    logged_df = (
        ModelStore(spark, output_dir).runs.read().selectExpr("station", "metrics.rmse")
    )
    assert logged_df.collect() == scores.select("station", "rmse").collect() * 2


def test_serves_latest_deployed_model(spark, awkward_dir, output_dir):
    forecasting.deploy_weekly_smoothing(
        spark,
        awkward_dir,
        period=Period.of("2020-01-01", "2021-01-01"),
        station="total",
        output_dir=output_dir,
    )
    up_to_last_poll = Period.of("2020-01-01", "2023-06-18T23")
    deployed_df = forecasting.deploy_weekly_smoothing(
        spark, awkward_dir, period=up_to_last_poll, output_dir=output_dir
    )
    assert (
        ModelStore(spark, output_dir).models.read().where("station = 'total'").count()
        == 2
    )

    served_df = serving.predict_station_balance(
        spark, awkward_dir, horizon=168, model_dir=output_dir
    )
    assert_same_rows(
        served_df.drop("step"), deployed_df.select("station", "startdate", "forecast")
    )
    request_df = spark.createDataFrame(
        [(1, MILL, IDA, at("2023-06-19 03:00"))], SCHEMAS["trip_requests"]
    )
    (plan,) = serving.plan_trips(
        spark, awkward_dir, requests=request_df, model_dir=output_dir
    ).collect()
    assert plan.feasible


def test_forecast_rejects_zero_horizon(spark, awkward_dir):
    with pytest.raises(ValueError):
        serving.predict_station_balance(spark, awkward_dir, horizon=0)


def test_deployment_returns_only_its_stations_and_evaluation_does_not_refit(
    spark, tmp_path, output_dir
):
    trips = [
        make_trip(1, at("2020-03-02"), "Old", "Old"),
        make_trip(2, at("2022-03-02"), "New", "New"),
    ]
    data_dir = write_inputs(
        tmp_path, rentals=[*trips, make_trip(3, at("2022-04-01 05:00"), "New", "Other")]
    )
    for year, station in ((2020, "old"), (2022, "new")):
        march = Period.of(f"{year}-03-01", f"{year}-04-01")
        deployed_df = forecasting.deploy_weekly_smoothing(
            spark, data_dir, period=march, output_dir=output_dir
        )
        assert deployed_df.groupBy("station").count().collect() == [(station, 168)]

    mtimes_before = get_file_mtimes(output_dir)
    scores = serving.evaluate_saved_models(
        spark, data_dir, model_dir=output_dir
    ).select("station", "n_hours", "mae")
    assert sorted(scores.collect()) == [
        ("new", 3984, 1 / 3984),
        ("old", 3984, 0),
        ("other", 0, None),
    ]
    assert get_file_mtimes(output_dir) == mtimes_before
