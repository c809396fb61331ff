"""Holdout accuracy tests for models that have no exact reference output."""

import json
from datetime import timedelta

import numpy as np
import pytest

from spokeflow.models.tbats import forecast_tbats
from spokeflow.periods import Period
from spokeflow.plans import demand, forecasting
from spokeflow.sources.model_store import ModelStore
from tests.awkward import make_trip
from tests.stepwise import (
    N_TEST,
    N_TRAIN,
    assert_close,
    pair_series_with_results,
    ols_residuals,
)
from tests.support import as_pandas, write_inputs

HALF_YEAR = Period.of("2021-05-03", "2021-10-31").whole_days()
HOLDOUT_PERIOD = Period.of("2021-10-18", "2021-10-31").whole_days()
OPTIONS = {"period": HALF_YEAR, "holdout": HOLDOUT_PERIOD}


def write_commuter_inputs(directory, extra_start_times=()) -> str:
    """Write synthetic weather feeds and Home-to-Work trips with daily seasonality and much lower demand in rain."""
    rng = np.random.default_rng(11)
    hours = [HALF_YEAR.first + timedelta(hours=i) for i in range(HALF_YEAR.n_hours)]
    is_rainy = rng.random(len(hours)) < 0.3
    counts = rng.poisson(
        10 + 4 * np.sin(np.arange(len(hours)) * np.pi / 12) - 5 * is_rainy
    )
    start_times = [
        hour for hour, count in zip(hours, counts) for _ in range(count)
    ] + list(extra_start_times)
    timestamps = [f"{hour:%Y-%m-%dT%H:%M}" for hour in hours]
    feeds = {
        "weather_hourly": {
            "hourly": {"time": timestamps, "rain": is_rainy.astype(int).tolist()}
        },
        "sun_daily": {
            "daily": {"sunrise": timestamps[::24], "sunset": timestamps[12::24]}
        },
    }
    return write_inputs(
        directory,
        rentals=[
            make_trip(i, start, "Home", "Work") for i, start in enumerate(start_times)
        ],
        feed_documents=[
            (i, feed, hours[-1], json.dumps(feeds[feed]))
            for i, feed in enumerate(feeds)
        ],
    )


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory) -> str:
    return write_commuter_inputs(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="module")
def festive_dir(tmp_path_factory) -> str:
    """Write the same inputs as `town_dir`, plus a demand spike in the holdout period."""
    return write_commuter_inputs(
        tmp_path_factory.mktemp("festive"), [HOLDOUT_PERIOD.first] * 500
    )


def unexplained_variance_ratio(forecasts) -> float:
    return (
        np.mean((forecasts.actual - forecasts.forecast) ** 2)
        / forecasts.groupby("station").actual.var().mean()
    )


# The variance is 37% daily seasonality, 24% rain and 39% irreducible noise.
@pytest.mark.parametrize(
    "job, allowed",
    [
        (forecasting.tbats_forecast, 0.7),
        (forecasting.neural_station_forecast, 0.47),
    ],
)
def test_model_learns_signal_without_data_leakage(
    spark, town_dir, festive_dir, job, allowed
):
    base_pdf = as_pandas(job(spark, town_dir, **OPTIONS), "station", "startdate")
    assert len(base_pdf) == 2 * HOLDOUT_PERIOD.n_hours
    assert unexplained_variance_ratio(base_pdf) < allowed
    spike_pdf = as_pandas(job(spark, festive_dir, **OPTIONS), "station", "startdate")
    assert np.abs(spike_pdf.actual - base_pdf.actual).max() == 500
    assert_close(spike_pdf.forecast, base_pdf.forecast)


def test_tbats_selects_correct_harmonics_and_trend(spark):
    hours = np.arange(4032)
    # Raw noise can contain a significant harmonic or trend by chance, so regress both out.
    regressors = np.column_stack([hours, hours[:, None] % 24 == np.arange(24)])
    wave = ols_residuals(
        np.random.default_rng(11).normal(size=len(hours)), regressors
    ) + np.sin(hours * np.pi / 12)
    series = {
        "wave": wave,
        "peaks": wave + np.cos(hours * np.pi / 3),
        "growth": wave + hours / 100,
    }
    train_df = spark.createDataFrame(
        [(name, values.tolist()) for name, values in series.items()],
        ["station", "train"],
    )
    components = {
        row.station: (row.harmonics, row.trend)
        for row in forecast_tbats(train_df, 24, 1).collect()
    }
    assert components == {
        "wave": (1, "none"),
        "peaks": (4, "none"),
        "growth": (1, "linear"),
    }


def test_demand_model_does_not_leak_test_targets(spark, town_dir, festive_dir):
    base_pdf, spike_pdf = (
        as_pandas(demand.city_demand_model(spark, path), "startdate")
        for path in (town_dir, festive_dir)
    )
    assert_close(spike_pdf.prediction, base_pdf.prediction)
    holdout_pdf = base_pdf[base_pdf.split == "test"]
    assert (
        np.mean((holdout_pdf.target - holdout_pdf.prediction) ** 2)
        < 0.75 * holdout_pdf.target.var()
    )


@pytest.mark.parametrize(
    "job", [forecasting.tbats_forecast, forecasting.neural_station_forecast]
)
def test_long_horizon_forecast_beats_seasonal_naive_baseline(spark, data_dir, job):
    model_sse = naive_sse = 0
    for values, rows in pair_series_with_results(
        job(spark, data_dir), data_dir, "startdate"
    ):
        assert_close(rows.actual, values[N_TRAIN:-N_TEST])
        assert np.isfinite(rows.forecast).all()
        model_sse += np.sum((rows.actual - rows.forecast) ** 2)
        naive_sse += np.sum(
            (rows.actual - np.resize(values[N_TRAIN - 24 : N_TRAIN], len(rows))) ** 2
        )
    assert model_sse < naive_sse


@pytest.mark.parametrize(
    "job", [forecasting.tbats_forecast, forecasting.neural_station_forecast]
)
def test_long_horizon_forecast_beats_best_constant_baseline(spark, sample_dir, job):
    station_results = [
        rows for _, rows in pair_series_with_results(job(spark, sample_dir), sample_dir)
    ]
    best_constant_sse = sum(
        np.sum((rows.actual - rows.actual.mean()) ** 2) for rows in station_results
    )
    assert (
        sum(np.sum((rows.actual - rows.forecast) ** 2) for rows in station_results)
        < 0.95 * best_constant_sse
    )


def test_early_stopping_saves_best_checkpoint(spark, town_dir, output_dir):
    store = ModelStore(spark, output_dir)
    schema = "weights array<float>, best_epoch int, epochs int"
    options = {**OPTIONS, "station": "work", "output_dir": output_dir}
    forecasting.neural_station_forecast(spark, town_dir, max_epochs=500, **options)
    model = store.newest("neural", schema).first()
    assert 0 < model.best_epoch < model.epochs
    forecasting.neural_station_forecast(
        spark, town_dir, max_epochs=model.best_epoch, **options
    )
    assert store.newest("neural", schema).first()[2:] == (
        model.weights,
        model.best_epoch,
        model.best_epoch,
    )
