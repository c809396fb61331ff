"""Forecasts from saved seasonal model states.

A state is a row with ``station``, ``trained_to``, ``base_level`` and ``season``, whose first element
corresponds to the hour after ``trained_to``. Joins and shuffles operate on the states, which are only
expanded into thousands of forecast hours in the last step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import as_column
from spokeflow.functions.names import station_title
from spokeflow.functions.statistics import error_metrics
from spokeflow.functions.times import (
    HOURS_PER_DAY,
    from_epoch_hour,
    epoch_hour,
    hourly_sequence,
    iso_milliseconds,
)
from spokeflow.operators.series import StationSeries
from spokeflow.session import spread_by
from spokeflow.sources.model_store import is_valid_model

_DOCUMENT_SCHEMA = (
    "columns array<string>, index array<string>, data array<array<double>>"
)


def forecast_at(step: Column | str) -> Column:
    """Return a state's forecast ``step`` hours after ``trained_to``. Steps start at 1."""
    return F.col("base_level") + F.get(
        "season", (as_column(step) - 1) % F.array_size("season")
    )


def _forecast_hours(horizon: int) -> Column:
    if horizon < 1:
        raise ValueError(f"a forecast reaches at least one hour ahead, not {horizon}")
    return hourly_sequence(from_epoch_hour(epoch_hour("trained_to") + 1), horizon)


def explode_forecasts(states: DataFrame, horizon: int) -> DataFrame:
    """Explode each state into one row per hour of the horizon, adding ``step``, ``startdate`` and ``forecast``."""
    return (
        spread_by(states)
        .select("*", F.posexplode(_forecast_hours(horizon)).alias("step", "startdate"))
        .withColumn("step", F.col("step") + 1)
        .withColumn("forecast", forecast_at("step"))
    )


def build_forecast_documents(states: DataFrame, horizon: int) -> DataFrame:
    """Build one JSON ``document`` per state: its station as ``columns``, hours as ``index``, forecasts as ``data``."""
    document = F.struct(
        F.array("station").alias("columns"),
        F.transform(_forecast_hours(horizon), iso_milliseconds).alias("index"),
        F.transform(
            _forecast_hours(horizon), lambda _, i: F.array(forecast_at(i + 1))
        ).alias("data"),
    )
    return spread_by(states).select(F.to_json(document).alias("document"))


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return each ``document`` with its station, first and last hour, and first day of forecasts."""
    return documents.select(
        "document", F.inline(F.array(F.from_json("document", _DOCUMENT_SCHEMA)))
    ).selectExpr(
        "columns[0] AS station",
        "CAST(index[0] AS timestamp_ntz) AS first_hour",
        "CAST(element_at(index, -1) AS timestamp_ntz) AS last_hour",
        f"flatten(slice(data, 1, {HOURS_PER_DAY})) AS first_day",
        "document",
    )


def _join_states(series: StationSeries, states: DataFrame, how: str) -> DataFrame:
    """Join states to their series without reshuffling the series. ``first`` is the array index of step 1."""
    joined = series.frame.join(states.hint("shuffle_hash"), "station", how)
    return joined.withColumn("first", series.period.position("trained_to") + 1)


def score_states(series: StationSeries, states: DataFrame, horizon: int) -> DataFrame:
    """Compute error metrics per station and ``file_path`` over the hours where forecast and series overlap.

    A station with an invalid or missing model keeps its row, with no hours scored.
    """
    start = F.greatest("first", F.lit(0))
    n_overlap = F.least(F.col("first") + horizon, F.lit(series.period.n_hours)) - start
    actuals = F.when(
        is_valid_model() & (n_overlap > 0), F.slice("balances", start + 1, n_overlap)
    )

    def pair_with_forecast(balance: Column, i: Column) -> Column:
        return F.struct(
            balance.alias("actual"),
            forecast_at(start + i - F.col("first") + 1).alias("forecast"),
        )

    return (
        _join_states(series, states, "left")
        .select(
            "station",
            "file_path",
            F.inline_outer(F.transform(actuals, pair_with_forecast)),
        )
        .groupBy("station", "file_path")
        .agg(*error_metrics())
    )


def build_chart_data(
    series: StationSeries, states: DataFrame, hours_back: int, hours_ahead: int
) -> DataFrame:
    """Return actual balances around each model's training cutoff, alongside its first forecasts."""

    def build_point(step: Column) -> Column:
        position = F.col("first") + step - 1
        return F.struct(
            step.alias("step"),
            series.period.hour_at(position).alias("startdate"),
            F.get("balances", position).alias("actual"),
            F.when(step >= 1, forecast_at(step)).alias("forecast"),
        )

    steps = F.sequence(F.lit(1 - hours_back), F.lit(hours_ahead))
    joined = _join_states(
        series, states.withColumn("title", station_title("station")), "inner"
    )
    return joined.select("station", "title", F.inline(F.transform(steps, build_point)))
