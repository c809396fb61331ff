"""Dense hourly balance series for all stations.

Most station hours have no trips, so only days with trips are shuffled. Gaps are zero-filled
afterwards within each station's partition. Series length depends on the period rather than the
trip count, so busy stations do not cause data skew.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import HOURS_PER_DAY, EPOCH, hourly_sequence
from spokeflow.functions.vectors import dense_vector
from spokeflow.operators.day_sheets import aggregate_daily_arrays, merge_by_station_key
from spokeflow.operators.flows import explode_route_endpoints
from spokeflow.periods import Period

_HOURS_PER_BLOCK = 256


def daily_balance_arrays(routes: DataFrame, period: Period) -> DataFrame:
    """Aggregate the period's route counts into daily net balance arrays per raw station name. This step scans the trips."""
    return aggregate_daily_arrays(
        explode_route_endpoints(routes.filter(period.contains("startdate"))),
        ["station_name"],
        ["balance"],
    )


@dataclass(frozen=True)
class StationSeries:
    """A DataFrame with one row per ``station`` and a ``balances`` array covering every hour of ``period``."""

    frame: DataFrame
    period: Period

    @classmethod
    def from_sheets(cls, daily_arrays: DataFrame, period: Period) -> "StationSeries":
        """Build the series from :func:`daily_balance_arrays`, merging station name variants and zero-filling gaps."""
        daily_arrays = merge_by_station_key(daily_arrays, by_station=True)
        hourly_balances = F.expr(
            f"array({', '.join(f'coalesce(get(balance, {hour}), 0)' for hour in range(HOURS_PER_DAY))})"
        )
        day_index = F.col("day") - (period.first - EPOCH).days
        dense_days = dense_vector(
            day_index,
            hourly_balances,
            period.n_days,
            zero=F.expr(f"array_repeat(0L, {HOURS_PER_DAY})"),
        )
        period_balances = F.slice(
            F.flatten(dense_days), period.first.hour + 1, period.n_hours
        )
        return cls(
            daily_arrays.groupBy("station").agg(period_balances.alias("balances")),
            period,
        )

    def only(self, station: str | None) -> "StationSeries":
        """Filter to one station key, or keep all stations if ``station`` is None."""
        return (
            self
            if station is None
            else StationSeries(
                self.frame.filter(F.col("station") == station), self.period
            )
        )

    def with_columns(self, **columns: Column) -> "StationSeries":
        """Add per-station columns, which :meth:`blocks` and :meth:`rows` pass through, or replace ``balances``."""
        return StationSeries(self.frame.withColumns(columns), self.period)

    def values_in(self, period: Period) -> Column:
        """Return the slice of ``balances`` for a sub-period."""
        if period.first < self.period.first or period.last > self.period.last:
            raise ValueError(
                f"{period} reaches beyond the series, which covers {self.period}"
            )
        return F.slice(
            "balances", self.period.index_of(period.first) + 1, period.n_hours
        )

    def before(self, cutoff: datetime) -> "StationSeries":
        """Truncate the series to the hours before ``cutoff``."""
        period = self.period.before(cutoff)
        return StationSeries(
            self.frame.withColumn("balances", self.values_in(period)), period
        )

    def holdout(self, period: Period) -> DataFrame:
        """Split each station's balances into ``train`` (before ``period``) and ``actual`` (within it)."""
        train = self.values_in(self.period.before(period.first))
        return self.frame.select(
            "station", train.alias("train"), self.values_in(period).alias("actual")
        )

    def blocks(
        self, size: int, back: int = 0, ahead: int = 0, padding: float | None = None
    ) -> DataFrame:
        """Return one row per station and block of ``size`` hours, with its zero-based start index in ``first``.

        The ``block`` array also includes ``back`` preceding and ``ahead`` following balances, so lags
        can be read by index without sorting rows. Hours outside the series are filled with ``padding``.
        """
        passthrough_cols = self.frame.drop("balances").columns
        left_pad, right_pad = (
            F.array_repeat(F.lit(padding), count) for count in (back, ahead)
        )
        return (
            self.frame.select(
                *passthrough_cols,
                F.concat(left_pad, "balances", right_pad).alias("padded"),
            )
            .selectExpr(
                "*", f"explode(sequence(0, {self.period.n_hours - 1}, {size})) AS first"
            )
            .select(
                *passthrough_cols,
                "first",
                F.slice("padded", F.col("first") + 1, back + size + ahead).alias(
                    "block"
                ),
            )
        )

    def rows(self, **shifts: int) -> DataFrame:
        """Return one row per station and hour, with the hour index ``t``, ``startdate`` and ``balance``.

        Each keyword adds a lead (positive hours) or lag (negative hours) of the balance, null outside the series.
        """
        shifts = {"balance": 0, **shifts}
        back = -min(shifts.values())
        ahead = max(shifts.values())
        n_hours = F.least(F.lit(_HOURS_PER_BLOCK), self.period.n_hours - F.col("first"))
        return (
            self.blocks(_HOURS_PER_BLOCK, back, ahead)
            .select(
                "*",
                F.posexplode(
                    hourly_sequence(self.period.hour_at("first"), n_hours)
                ).alias("at", "startdate"),
            )
            .withColumn("t", F.col("first") + F.col("at"))
            .withColumns(
                {
                    name: F.expr(f"get(block, at + {back + shift})")
                    for name, shift in shifts.items()
                }
            )
            .drop("first", "block", "at")
        )


def explode_hourly_arrays(df: DataFrame, period: Period, *array_cols: str) -> DataFrame:
    """Explode parallel arrays that each cover ``period`` into one row per hour, with its ``startdate``."""
    passthrough_cols = df.drop(*array_cols).columns
    exploded = df.select(
        *passthrough_cols, F.posexplode(F.arrays_zip(*array_cols)).alias("t", "hour")
    )
    return exploded.select(
        *passthrough_cols, period.hour_at("t").alias("startdate"), "hour.*"
    )
