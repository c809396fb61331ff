"""Per-station time series, derived model inputs and diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.times import HOURS_PER_DAY
from spokeflow.models.unit_root import unit_root_test
from spokeflow.operators import correlation, resampling, windows
from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.operators.scaling import min_max_scaler, robust_scaler, train_test_label
from spokeflow.operators.series import StationSeries, daily_balance_arrays
from spokeflow.periods import HISTORY, HISTORY_MONTHS, VALIDATION, Period
from spokeflow.plans.features import bank_holidays
from spokeflow.plans.trips import load_completed_trip_counts
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import Table, output_root


def balance_series(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    station: str | None = None,
    *,
    reused: bool = False,
) -> StationSeries:
    """Return the hourly balance series for all stations with trips in the period, or for one station key.

    Set ``reused`` when several actions use the series: the aggregates are materialized so trips are scanned once.
    """
    daily_df = daily_balance_arrays(
        load_completed_trip_counts(spark, data_dir, None), period
    )
    return StationSeries.from_sheets(
        materialize(daily_df) if reused else daily_df, period
    ).only(station)


def station_hourly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    validation: Period = VALIDATION,
) -> DataFrame:
    """Build a gap-filled hourly balance series per station, split into train, val and test hours."""
    split_label = (
        F.when(F.col("t") < period.index_of(validation.first), "train")
        .when(F.col("t") <= period.index_of(validation.last), "val")
        .otherwise("test")
    )
    hourly_df = balance_series(spark, data_dir, period).rows()
    return hourly_df.select(
        "station", "startdate", "balance", split_label.alias("split")
    )


def series_with_calendar(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Add the day of the month and a bank holiday flag to each station's series."""
    holidays_df = (
        bank_holidays(spark, data_dir)
        .selectExpr("holiday_date AS date", "1 AS holiday")
        .filter(F.col("date").between(period.first.date(), period.last.date()))
        .distinct()
    )
    return (
        balance_series(spark, data_dir, period)
        .rows()
        .withColumn("date", F.col("startdate").cast("date"))
        .join(with_join_hint(holidays_df, period.n_days), "date", "left")
        .selectExpr(
            "station",
            "startdate",
            "balance",
            "day(date) AS day",
            "coalesce(holiday, 0) AS holiday",
        )
    )


def rolling_balance_stats(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY, hours: int = 12
) -> DataFrame:
    """Compute the mean and standard deviation of each station's balance over a trailing window."""
    return windows.rolling_statistics(balance_series(spark, data_dir, period), hours)


def lagged_balance(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY, lags: int = 7
) -> DataFrame:
    """Compute the first difference and lags of each station's hourly balance for autoregressive models."""
    return windows.lags_and_difference(balance_series(spark, data_dir, period), lags)


def next_hour_scaled(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    train_percent: int = 70,
    output_dir: str | None = None,
) -> DataFrame:
    """Build min-max scaled (balance, next-hour balance) pairs and write ``balance_ranges`` for inverse scaling."""
    n_pairs = period.n_hours - 1
    n_train = period.n_hours * train_percent // 100
    inputs = F.slice("balances", 1, n_pairs)
    targets = F.slice("balances", 2, n_pairs)
    series_with_ranges = (
        balance_series(spark, data_dir, period, reused=True)
        .with_columns(x_min=F.array_min(inputs), x_max=F.array_max(inputs))
        .with_columns(y_min=F.array_min(targets), y_max=F.array_max(targets))
    )
    Table(spark, f"{output_root(spark, output_dir)}/balance_ranges").replace(
        series_with_ranges.frame.drop("balances")
    )
    pairs_df = series_with_ranges.rows(next_balance=1).filter(F.col("t") < n_pairs)
    return pairs_df.select(
        "station",
        "startdate",
        "balance",
        "next_balance",
        min_max_scaler("x_min", "x_max").scale("balance").alias("x_scaled"),
        min_max_scaler("y_min", "y_max").scale("next_balance").alias("y_scaled"),
        F.when(F.col("t") < n_train, "train").otherwise("test").alias("split"),
    )


def robust_scaled_departures(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    train_percent: int = 90,
) -> DataFrame:
    """Scale each station's hourly departures by the median and interquartile range of its training hours.

    The windows run over hourly aggregates, so even the busiest station's partition has at most one row per hour.
    """
    ordered_window = Window.partitionBy("station").orderBy("startdate")
    station_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_label = train_test_label(
        F.row_number().over(ordered_window) - 1,
        F.count("*").over(station_window),
        train_percent,
    )
    scaler = robust_scaler(
        F.when(F.col("split") == "train", F.col("nooftrips")), station_window
    )
    return (
        resampling.hourly_departures(
            load_completed_trip_counts(spark, data_dir, period)
        )
        .withColumn("split", split_label)
        .withColumns({"center": scaler.center, "spread": scaler.spread})
        .withColumn("scaled", (F.col("nooftrips") - F.col("center")) / F.col("spread"))
    )


def monthly_station_trips(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY_MONTHS
) -> DataFrame:
    """Compute each station's monthly departures and mean per active hour, including months without trips."""
    return (
        resampling.monthly_departures(
            load_completed_trip_counts(spark, data_dir, None), period
        )
        .select(
            "station",
            F.posexplode(F.arrays_zip("trips", "active_hours")).alias(
                "number", "month"
            ),
        )
        .select(
            "station",
            period.month_at("number").alias("month_start"),
            "month.trips",
            F.try_divide("month.trips", "month.active_hours").alias("mean_hourly"),
        )
    )


def seasonal_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    season_days: int = 30,
) -> DataFrame:
    """Decompose each station's daily departures into trend, seasonal and residual components."""
    daily_departures = resampling.daily_departures(
        load_completed_trip_counts(spark, data_dir, None), period
    )
    return windows.seasonal_decompose(daily_departures, "trips", season_days).drop("t")


def required_bikes_and_docks(
    spark: SparkSession, data_dir: str, *, period: Period = HISTORY
) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet each day's demand."""
    return windows.daily_swings(balance_series(spark, data_dir, period))


def balance_acf(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    until: datetime = VALIDATION.first,
    max_lag: int = 50,
) -> DataFrame:
    """Compute the autocorrelation of each station's training series, with 5% significance bounds."""
    return correlation.autocorrelation(
        balance_series(spark, data_dir, period).before(until), max_lag
    )


def balance_pacf(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    until: datetime = VALIDATION.first,
    max_lag: int = 50,
) -> DataFrame:
    """Compute the partial autocorrelation of each station's training series to guide AR order selection."""
    return correlation.partial_autocorrelation(
        balance_series(spark, data_dir, period).before(until), max_lag
    )


def detect_seasonality(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    until: datetime = VALIDATION.first,
    max_period: int = HOURS_PER_DAY,
) -> DataFrame:
    """Detect which periods have a significant seasonal peak in each station's training series."""
    return correlation.seasonal_peaks(
        balance_series(spark, data_dir, period).before(until), max_period
    )


def stationarity_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = HISTORY,
    max_lags: int = 51,
    trend: bool = True,
) -> DataFrame:
    """Test each station's balance for a unit root, including a constant and, by default, a trend term."""
    return unit_root_test(balance_series(spark, data_dir, period), max_lags, trend)
