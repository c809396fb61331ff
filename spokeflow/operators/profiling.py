"""Column profiles of a large table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

from spokeflow.functions.statistics import QUARTILES
from spokeflow.operators.quantiles import ValueRange, exact_quantiles
from spokeflow.sources.scratch import materialize

# The kinds of value that have statistics of their own: the column types of each, and the type they are counted as.
_TYPE_CATEGORIES = {
    "number": (IntegralType, "bigint"),
    "time": (TimestampNTZType, "timestamp_ntz"),
    "text": (StringType, "string"),
}


def columns_of_type(frame: DataFrame, data_type: type[DataType]) -> list[str]:
    """The names of the columns of a type, such as ``StringType``."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, data_type)
    ]


def value_counts(frame: DataFrame, *columns: str) -> DataFrame:
    """Each combination of values in the columns, nulls included, with its ``n_rows``."""
    return frame.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def _all_value_counts(frame: DataFrame) -> DataFrame:
    """For each ``column_name``, its distinct values with their ``n_rows``, as ``number``, ``time`` or ``text``."""

    def counts_of(name: str) -> DataFrame:
        values = (
            (F.col("value") if name in columns_of_type(frame, kind) else F.lit(None))
            .cast(sql_type)
            .alias(alias)
            for alias, (kind, sql_type) in _TYPE_CATEGORIES.items()
        )
        counts = value_counts(frame, name).toDF("value", "n_rows")
        return counts.select(
            F.lit(name).alias("column_name"),
            F.isnotnull("value").alias("present"),
            "n_rows",
            *values,
        )

    return reduce(DataFrame.union, map(counts_of, frame.columns))


def _lookup_by_column_name(values: dict[str, float]) -> Column:
    cases = (
        F.when(F.col("column_name") == name, float(value))
        for name, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))


def profile(frame: DataFrame) -> DataFrame:
    """One row per column with its nulls and distinct values and, by type, its spread or commonest value.

    Every column is scanned once and counted on its own, which keeps the aggregation keys narrow. All
    statistics then come from those counts.
    """
    counts = materialize(_all_value_counts(frame))
    number = F.col("number")
    n_rows = F.col("n_rows")
    # Summed exactly, because doubles cannot hold large ids.
    extents = (
        F.min(number),
        F.max(number),
        F.sum(n_rows),
        F.sum(number.cast("decimal(19, 0)") * n_rows),
    )
    measured = (
        counts.filter(number.isNotNull()).groupBy("column_name").agg(*extents).collect()
    )
    spans = [ValueRange(*row[:4]) for row in measured]
    apart = counts.select(
        n_rows,
        *(
            F.when(F.col("column_name") == name, number).alias(name)
            for name, *_ in spans
        ),
    )
    quartiles = exact_quantiles(apart, spans, list(QUARTILES.values()), n_rows)

    mean = _lookup_by_column_name(
        {name: int(total) / size for name, _, _, size, total in measured}
    )
    n_present = F.expr("coalesce(sum(n_rows) FILTER (WHERE present), 0)")
    top = F.expr("min(struct(-n_rows AS rarity, text)) FILTER (WHERE text IS NOT NULL)")
    names = frame.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(frame.columns)).alias("column_name")
    )
    by_column = counts.unionByName(names, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.expr("coalesce(sum(n_rows) FILTER (WHERE NOT present), 0) AS n_null"),
        n_present.alias("n_present"),
        F.count_if("present").alias("n_distinct"),
        mean.alias("mean"),
        F.sqrt(F.try_divide(F.sum(n_rows * (number - mean) ** 2), n_present - 1)).alias(
            "std"
        ),
        F.min(number).cast("double").alias("min_value"),
        *(
            _lookup_by_column_name(
                {name: own[n] for name, own in quartiles.items()}
            ).alias(key)
            for n, key in enumerate(QUARTILES)
        ),
        F.max(number).cast("double").alias("max_value"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
        top["text"].alias("top_value"),
        (-top["rarity"]).alias("top_count"),
    )
