"""Time series operators: lags, rolling statistics, seasonal decomposition and training windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import HOURS_PER_DAY
from spokeflow.operators.series import StationSeries
from spokeflow.session import spread_by

_ROWS_PER_BLOCK = 1024


def _lag_shifts(n_lags: int) -> dict[str, int]:
    return {f"lag_{lag}": -lag for lag in range(1, n_lags + 1)}


def rolling_statistics(series: StationSeries, window_hours: int) -> DataFrame:
    """Compute the trailing mean and sample standard deviation. Both are null until the window is full."""
    lags = _lag_shifts(window_hours - 1)
    window_cols = ["balance", *lags]
    sum_sql = " + ".join(window_cols)
    sum_squares_sql = " + ".join(
        f"({name} - rolling_mean) * ({name} - rolling_mean)" for name in window_cols
    )
    return (
        series.rows(**lags)
        .withColumn("rolling_mean", F.expr(sum_sql) / window_hours)
        .withColumn(
            "rolling_std",
            F.sqrt(F.try_divide(F.expr(sum_squares_sql), F.lit(window_hours - 1))),
        )
        .select("station", "startdate", "balance", "rolling_mean", "rolling_std")
    )


def lags_and_difference(series: StationSeries, n_lags: int) -> DataFrame:
    """Compute the hourly first difference and the previous ``n_lags`` balances, most recent first."""
    lags = _lag_shifts(n_lags)
    return (
        series.rows(**lags)
        .withColumns(
            {"difference": F.col("balance") - F.col("lag_1"), "lags": F.array(*lags)}
        )
        .select("station", "startdate", "balance", "difference", "lags")
    )


def daily_swings(series: StationSeries) -> DataFrame:
    """Compute bikes needed, docks needed and net change per station and day from the cumulative balance since midnight."""

    def make_state(running_min: Column, running_max: Column, total: Column) -> Column:
        return F.struct(
            running_min.alias("lowest"),
            running_max.alias("highest"),
            total.alias("total"),
        )

    def update_state(acc: Column, balance: Column) -> Column:
        total = acc.total + balance
        return make_state(
            F.least(acc.lowest, total), F.greatest(acc.highest, total), total
        )

    zero = F.lit(0).cast("bigint")
    period = series.period
    padded_df = series.frame.withColumn(
        "balances", F.concat(F.array_repeat(zero, period.first.hour), "balances")
    )
    return (
        StationSeries(padded_df, period.whole_days())
        .blocks(HOURS_PER_DAY)
        .select(
            "station",
            "first",
            F.inline(
                F.array(
                    F.aggregate("block", make_state(zero, zero, zero), update_state)
                )
            ),
        )
        .selectExpr(
            "station",
            f"DATE '{period.first.date()}' + int(first / {HOURS_PER_DAY}) AS trip_date",
            "-lowest AS bikes_needed",
            "highest AS docks_needed",
            "total AS net_change",
        )
    )


def seasonal_decompose(df: DataFrame, value_col: str, season_length: int) -> DataFrame:
    """Decompose gap-free (station, t, value) rows into trend (centred moving average), seasonal and residual components."""
    half_width = season_length // 2
    station_window = Window.partitionBy("station")
    ordered_window = station_window.orderBy("t")
    window_sum = F.sum(value_col).over(
        ordered_window.rowsBetween(-half_width, half_width)
    )
    endpoint_sum = F.lag(value_col, half_width).over(ordered_window) + F.lead(
        value_col, half_width
    ).over(ordered_window)
    # An even season length has no middle row, so the window spans one extra row and both endpoints get half weight.
    trend = (
        window_sum - endpoint_sum * (0.0 if season_length % 2 else 0.5)
    ) / season_length
    phase_mean = F.avg(F.col(value_col) - F.col("trend")).over(
        Window.partitionBy("station", F.col("t") % season_length)
    )
    mean_of_phases = F.avg(
        F.when(F.col("t") < season_length, F.col("phase_mean"))
    ).over(station_window)
    return (
        df.withColumn("trend", trend)
        .withColumn("phase_mean", phase_mean)
        .withColumn("seasonal", F.col("phase_mean") - mean_of_phases)
        .withColumn("residual", F.col(value_col) - F.col("trend") - F.col("seasonal"))
        .drop("phase_mean")
    )


def with_preceding_rows(
    df: DataFrame, columns: Sequence[str], length: int, output_col: str
) -> DataFrame:
    """Add a matrix of the preceding ``length`` rows ordered by ``position``, dropping rows with an incomplete window.

    The table is partitioned into overlapping blocks so the windows can be computed in parallel.
    """
    block_size = max(_ROWS_PER_BLOCK, length)
    lookback_window = (
        Window.partitionBy("block").orderBy("position").rowsBetween(-length, -1)
    )
    return (
        df.withColumn(
            "block",
            F.expr(
                f"explode(sequence(position DIV {block_size}, (position + {length}) DIV {block_size}))"
            ),
        )
        .transform(spread_by, "block")
        .withColumn(
            output_col,
            F.collect_list(F.array(*columns).cast("array<double>")).over(
                lookback_window
            ),
        )
        .filter(f"block = position DIV {block_size} AND position >= {length}")
        .drop("block")
    )
