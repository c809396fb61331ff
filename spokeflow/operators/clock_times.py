"""Parsing of timestamp strings, with or without a UTC offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.parsing import parse_local_timestamp

TIME_PARTS = ("year", "month", "day", "hour", "minute", "second", "weekday")


def with_time_parts(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Parse the string column ``timestamp_col`` into ``local_time`` and add its ``TIME_PARTS``.

    Any offset is dropped rather than applied, because trips and weather are joined on wall-clock time. Monday is
    weekday 0. A null or unparseable timestamp yields null in every added column.
    """
    parsed_df = df.withColumn("local_time", parse_local_timestamp(timestamp_col))
    return parsed_df.withColumns(
        {part: F.expr(f"{part}(local_time)") for part in TIME_PARTS}
    )
