"""Baseline forecasts for benchmarking other models, implemented as native Spark expressions."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining
from spokeflow.functions.statistics import error_metrics
from spokeflow.functions.times import HOURS_PER_DAY
from spokeflow.functions.vectors import array_literal, dot, total
from spokeflow.models.regression import harmonics
from spokeflow.operators.series import StationSeries

NAIVE_MODELS = ("naive_1", "naive_24", "naive_adjusted")


def with_naive_forecasts(holdout: DataFrame, horizon: int) -> DataFrame:
    """Add three forecast arrays that repeat ``train``'s last value, last day, and last day minus last value."""

    def repeat_to_horizon(day: Column) -> Column:
        return F.slice(
            F.flatten(F.array_repeat(day, horizon // HOURS_PER_DAY + 1)), 1, horizon
        )

    last_day = F.col("last_day")
    last_value = F.element_at("last_day", -1)
    forecasts = (
        F.array_repeat(last_value, horizon),
        repeat_to_horizon(last_day),
        repeat_to_horizon(F.transform(last_day, lambda balance: balance - last_value)),
    )
    last_day_df = holdout.withColumn(
        "last_day", F.slice("train", -HOURS_PER_DAY, HOURS_PER_DAY)
    )
    return last_day_df.withColumns(dict(zip(NAIVE_MODELS, forecasts))).drop("last_day")


def _fourier_solution_matrix(n_train: int, order: int) -> np.ndarray:
    """Return the matrix mapping a series' 25 moments to its fitted curve: 24 hourly intercepts, then a slope.

    The moments are the series' sums by hour of day, followed by its sum weighted by the time index.
    """
    basis = np.zeros((2 + 2 * order, HOURS_PER_DAY + 1))
    basis[0, :HOURS_PER_DAY] = 1
    basis[1, HOURS_PER_DAY] = 1 / n_train
    basis[2:, :HOURS_PER_DAY] = harmonics(
        np.arange(HOURS_PER_DAY), HOURS_PER_DAY, order
    )
    hours = np.arange(n_train)
    design = basis[:, hours % HOURS_PER_DAY] + np.outer(basis[:, HOURS_PER_DAY], hours)
    return basis.T @ np.linalg.pinv(design @ design.T) @ basis


def with_fourier_forecast(
    holdout: DataFrame, n_train: int, horizon: int, order: int = 1
) -> DataFrame:
    """Add a ``fourier`` forecast array from a linear trend plus ``order`` daily harmonics fitted to ``train``.

    All stations share the same regressors, so the normal equations are solved once on the driver.
    """

    def sum_for_hour(hour: Column) -> Column:
        indices = F.sequence(hour, F.lit(n_train - 1), F.lit(HOURS_PER_DAY))
        return F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + F.get("train", i))

    weighted_sum = total(F.transform("train", lambda balance, hour: balance * hour))
    moments = F.array_append(
        F.transform(F.expr(f"sequence(0, {HOURS_PER_DAY - 1})"), sum_for_hour),
        weighted_sum,
    )
    curve = F.transform(
        array_literal(_fourier_solution_matrix(n_train, order).tolist()),
        lambda row: dot(row, "moments"),
    )
    forecast_sql = f"transform(sequence({n_train}, {n_train + horizon - 1}), t -> curve[t % {HOURS_PER_DAY}] + t * curve[{HOURS_PER_DAY}])"
    return (
        holdout.withColumn("moments", prevent_inlining(moments))
        .withColumn("curve", prevent_inlining(curve))
        .withColumn("fourier", F.expr(forecast_sql))
        .drop("moments", "curve")
    )


def backtest(series: StationSeries, start_percent: int, horizon: int) -> DataFrame:
    """Backtest three baselines ``horizon`` hours ahead from every cutoff after ``start_percent`` of the series.

    Each baseline needs only a lag or a running mean, so all cutoffs are evaluated in one pass. The 24
    hour-of-day running means are computed in the same row, so the window sorts days rather than hours.
    """
    seasonal_lag = math.ceil(horizon / HOURS_PER_DAY) * HOURS_PER_DAY
    first_target = math.ceil(series.period.n_hours * start_percent / 100) + horizon - 1
    expanding_window = (
        Window.partitionBy("station")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Each block starts with the latest day whose values are all observed in time to forecast its target day.
    hour_means = F.array(
        *(
            F.avg(F.get("block", hour)).over(expanding_window)
            for hour in range(HOURS_PER_DAY)
        )
    )

    def value_at_lag(lag: int) -> Column:
        return F.get("block", F.col("hour") + seasonal_lag - lag)

    forecasts = {
        "naive_1": value_at_lag(horizon),
        "naive_24": value_at_lag(seasonal_lag),
        "hour_mean": F.col("hour_mean"),
    }
    return (
        series.blocks(HOURS_PER_DAY, back=seasonal_lag)
        .withColumn("hour_means", hour_means)
        .select(
            "station",
            "first",
            "block",
            F.posexplode("hour_means").alias("hour", "hour_mean"),
        )
        .filter(F.col("first") + F.col("hour") >= first_target)
        .withColumn("actual", value_at_lag(0))
        .groupBy("station")
        .agg(
            *(
                F.struct(*error_metrics(forecast)).alias(model)
                for model, forecast in forecasts.items()
            )
        )
        .unpivot("station", list(forecasts), "model", "errors")
        .selectExpr(
            "station",
            "model",
            "errors.n_hours AS n_forecasts",
            "errors.mae",
            "errors.rmse",
        )
    )
