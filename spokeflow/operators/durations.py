"""Trip durations between stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import sum_columns
from spokeflow.functions.names import station_key
from spokeflow.operators.flows import LONG_TRIP_SECONDS, ROUTE, counted_trips


def median_durations(trips: DataFrame) -> DataFrame:
    """Compute the exact median duration per pair of station keys, for trips shorter than an hour.

    The median is computed from a histogram, so even the busiest route contributes fewer than 3,600 values.
    """
    median = F.percentile("duration", 0.5, frequency=F.col("trips"))
    return (
        counted_trips(trips)
        .filter(F.col("duration").between(1, LONG_TRIP_SECONDS - 1))
        .groupBy(*ROUTE, "duration")
        .agg(F.count("*").alias("trips"))
        .withColumns(
            {
                "origin_station": station_key("startstation"),
                "destination_station": station_key("endstation"),
            }
        )
        .groupBy("origin_station", "destination_station")
        .agg(*sum_columns("trips"), median.alias("median_duration"))
    )
