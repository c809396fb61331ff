"""Autocorrelation analysis of each station's balance series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import prevent_inlining
from spokeflow.functions.statistics import Z_95
from spokeflow.functions.times import HOURS_PER_DAY
from spokeflow.functions.vectors import dense_vector, dot, total
from spokeflow.operators.series import StationSeries


def _lagged_products(series: StationSeries, max_lag: int) -> DataFrame:
    """Sum the lagged ``products`` of deviations from the mean per station and ``lag_hours``, starting at lag 0.

    Each intermediate row covers a day rather than an hour, and aggregation stays within the station's partition.
    """
    mean = total("balances") / series.period.n_hours
    deviations = F.transform("balances", lambda balance: balance - F.col("mean"))
    daily_sum_expr = " + ".join(
        f"get(block, {hour}) * get(block, {hour} + lag_hours)"
        for hour in range(HOURS_PER_DAY)
    )
    return (
        series.with_columns(mean=prevent_inlining(mean))
        .with_columns(balances=deviations)
        .blocks(HOURS_PER_DAY, ahead=max_lag + HOURS_PER_DAY, padding=0.0)
        .withColumn("lag_hours", F.expr(f"explode(sequence(0, {max_lag}))"))
        .groupBy("station", "lag_hours")
        .agg(F.sum(F.expr(daily_sum_expr)).alias("products"))
    )


def autocorrelation(series: StationSeries, max_lag: int) -> DataFrame:
    """Compute the ``acf`` and its 5% Bartlett ``bound`` per station and ``lag_hours``; null for a constant series."""
    running_window = (
        Window.partitionBy("station")
        .orderBy("lag_hours")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_sum_of_squares = F.sum(F.pow("acf", 2)).over(running_window) - F.pow("acf", 2)
    return (
        _lagged_products(series, max_lag)
        .withColumn(
            "acf", F.try_divide("products", F.first("products").over(running_window))
        )
        .filter("lag_hours > 0")
        .withColumn(
            "bound",
            Z_95 * F.sqrt((1 + 2 * prior_sum_of_squares) / series.period.n_hours),
        )
        .drop("products")
    )


def _durbin_levinson(acf: Column) -> Column:
    """Compute the PACF, the last coefficient of the best AR fit of each order, from an array of autocorrelations."""

    def make_state(weights: Column, pacf: Column) -> Column:
        return F.struct(weights.alias("weights"), pacf.alias("lasts"))

    def fit_next_order(acc: Column, correlation: Column) -> Column:
        prior_acf = F.slice(acf, 1, F.array_size(acc.weights))
        last_weight = F.try_divide(
            correlation - dot(acc.weights, F.reverse(prior_acf)),
            1 - dot(acc.weights, prior_acf),
        )

        def update_state(weight: Column) -> Column:
            updated_weights = F.zip_with(
                acc.weights, F.reverse(acc.weights), lambda w, w_rev: w - weight * w_rev
            )
            return make_state(
                F.array_append(updated_weights, weight),
                F.array_append(acc.lasts, weight),
            )

        return F.transform(F.array(last_weight), update_state)[0]

    empty_array = F.array().cast("array<double>")
    return F.aggregate(acf, make_state(empty_array, empty_array), fit_next_order)[
        "lasts"
    ]


def partial_autocorrelation(series: StationSeries, max_lag: int) -> DataFrame:
    """Compute the ``pacf`` per station and ``lag_hours`` by solving the Yule-Walker equations."""
    return (
        autocorrelation(series, max_lag)
        .groupBy("station")
        .agg(dense_vector(F.col("lag_hours") - 1, "acf", max_lag).alias("acf"))
        .select(
            "station", F.posexplode(_durbin_levinson(F.col("acf"))).alias("at", "pacf")
        )
        .selectExpr("station", "at + 1 AS lag_hours", "pacf")
    )


def seasonal_peaks(series: StationSeries, max_period: int) -> DataFrame:
    """Flag the periods from 2 to ``max_period`` hours that are significant local peaks of the autocorrelation."""
    lag_window = Window.partitionBy("station").orderBy("lag_hours")
    peak_threshold = F.greatest(
        F.lag("acf").over(lag_window), F.lead("acf").over(lag_window), "bound"
    )
    return (
        autocorrelation(series, max_period + 1)
        .withColumn("seasonal", F.coalesce(F.col("acf") > peak_threshold, F.lit(False)))
        .filter(F.col("lag_hours").between(2, max_period))
        .selectExpr("station", "lag_hours AS period_hours", "acf", "seasonal")
    )
