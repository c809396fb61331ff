"""Feature encoding: aggregate raw feature rows into one numeric row per hour."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import most_frequent, sum_columns
from spokeflow.functions.times import DATE_PARTS, date_parts
from spokeflow.functions.vectors import dense_vector
from spokeflow.operators.calendars import ZONE_FLAGS, with_event_zone
from spokeflow.operators.ordering import IndexedRows
from spokeflow.operators.profiling import value_counts
from spokeflow.session import spread_by
from spokeflow.sources.feeds import WEATHER
from spokeflow.sources.tables import Table

# Maps each flag to a predicate. The flag is set for an hour if any of its raw feature rows matches.
_FLAG_CONDITIONS = {
    "new_line": "new_line",
    "lockdown": "lockdown",
    "strike": "strike IS NOT NULL",
    "school_holidays": "school_holidays IS NOT NULL",
    "daytime": "daytime = 'daytime'",
}
EVENT_COUNTS = (*ZONE_FLAGS, "event")
COVARIATES = (*_FLAG_CONDITIONS, *EVENT_COUNTS, *WEATHER)
FEATURES = (*COVARIATES, *DATE_PARTS)


def _with_event_counts(df: DataFrame) -> DataFrame:
    return with_event_zone(df).selectExpr(
        "*", "int(event_latitude IS NOT NULL) AS event"
    )


def _aggregate_by_hour(
    df: DataFrame, weather_agg: Callable[[str], Column]
) -> DataFrame:
    """Aggregate the covariates per hour and count the ``raw_rows`` they represent."""
    return df.groupBy("startdate").agg(
        *(
            F.expr(f"max(if({condition}, 1, 0)) AS {name}")
            for name, condition in _FLAG_CONDITIONS.items()
        ),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in EVENT_COUNTS),
        *(weather_agg(name).alias(name) for name in WEATHER),
        F.expr("sum(greatest(event, 1)) AS raw_rows"),
    )


def summarise_rows(raw_df: DataFrame) -> DataFrame:
    """Aggregate raw features per hour: flags set by any row, event counts per zone and unscaled weather modes."""
    return _aggregate_by_hour(
        _with_event_counts(raw_df.filter("startdate IS NOT NULL")), most_frequent
    )


def summarise_conditions(conditions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the same result as :func:`summarise_rows` without building a raw feature row per event and hour."""
    daily_counts = (
        _with_event_counts(events).groupBy("date").agg(*sum_columns(*EVENT_COUNTS))
    )
    # Without events an hour has only one or two rows, so a window computes the mode much faster than an aggregate.
    weather_modes = {
        name: most_frequent(name).over(Window.partitionBy("startdate"))
        for name in WEATHER
    }
    return _aggregate_by_hour(
        conditions.withColumns(weather_modes).join(daily_counts, "date", "left"),
        F.first,
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Min-max scales hourly weather using the bounds learned during fitting."""

    bounds: dict[str, float | None]

    @classmethod
    def fit(cls, hourly: DataFrame) -> "FeatureEncoder":
        """Learn the range of each weather column from hourly summaries."""
        min_max_exprs = (
            f"{agg}({name}) AS {name}_{agg}"
            for name in WEATHER
            for agg in ("min", "max")
        )
        return cls(hourly.selectExpr(*min_max_exprs).first().asDict())

    @classmethod
    def load(cls, table: Table) -> "FeatureEncoder":
        """Load an encoder stored by :meth:`save`."""
        return cls(table.read().first().asDict())

    def save(self, table: Table) -> None:
        """Overwrite the table with a single row of minima and maxima."""
        columns = (
            F.lit(value).cast("double").alias(name)
            for name, value in self.bounds.items()
        )
        table.replace(table.spark.range(1, numPartitions=1).select(*columns))

    def transform(self, hourly: DataFrame) -> DataFrame:
        """Return ``startdate`` and the 23 features. Weather outside the fitted range is not clipped."""
        scaled = {}
        for name in WEATHER:
            low = self.bounds[f"{name}_min"]
            high = self.bounds[f"{name}_max"]
            scaled[name] = (
                F.lit(None).cast("double")
                if low is None
                else (F.col(name) - low) / (high - low or 1.0)
            )
        return hourly.withColumns(scaled | date_parts("startdate")).select(
            "startdate", *FEATURES
        )


def build_title_vectors(
    conditions: DataFrame, events: DataFrame, vocabulary: IndexedRows
) -> DataFrame:
    """Count the raw feature rows per hour for each vocabulary title, and flag hours where any row has no title.

    The vector is built once per day and then multiplied by the hour's number of condition rows.
    """
    daily_vectors = (
        value_counts(events, "date", "event_title")
        .join(vocabulary.rows, "event_title", "left")
        .groupBy("date")
        .agg(
            dense_vector("position", "n_rows", vocabulary.size).alias("day_counts"),
            F.max(F.isnull("event_title").cast("int")).alias("untitled"),
        )
    )
    title_counts = (
        F.when(
            F.isnull("day_counts"),
            F.array_repeat(F.lit(0).cast("bigint"), vocabulary.size),
        )
        .when(F.col("n_rows") == 1, F.col("day_counts"))
        .otherwise(F.transform("day_counts", lambda count: count * F.col("n_rows")))
    )
    # Avoid a broadcast join: the vectors grow with the vocabulary, which Spark's size estimate ignores.
    return (
        spread_by(value_counts(conditions, "date", "startdate"), "date")
        .join(daily_vectors.hint("merge"), "date", "left")
        .select(
            "startdate",
            title_counts.alias("title_counts"),
            F.coalesce("untitled", F.lit(1)).alias("no_event"),
        )
    )
