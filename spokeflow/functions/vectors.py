"""Vector operations on numeric array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.columns import as_column


def dense_vector(
    index: Column | str, value: Column | str, length: int, zero: Column | int = 0
) -> Column:
    """Aggregate (index, value) rows into a dense array of ``length`` elements, filling gaps with ``zero``.

    Indices are zero-based and must be unique within a group, so a group has at most ``length``
    rows. Rows with a null index are ignored.
    """
    index = as_column(index).cast("int")
    entry = F.when(
        index.isNotNull(), F.struct(index.alias("at"), as_column(value).alias("value"))
    )
    entries = F.sort_array(F.collect_list(entry))
    # Pair each entry with the gap before it. The final gap has no entry and extends to the end of the array.
    gap_starts = F.concat(
        F.array(F.lit(0)), F.transform(entries, lambda item: item.at + 1)
    )

    def pad_entry(item: Column, gap_start: Column) -> Column:
        padding = F.array_repeat(
            F.lit(zero), F.coalesce(item.at, F.lit(length)) - gap_start
        )
        return F.when(item.isNull(), padding).otherwise(
            F.array_append(padding, item.value)
        )

    return F.flatten(F.zip_with(entries, gap_starts, pad_entry))


def array_literal(values: Sequence) -> Column:
    """Build a flat or nested array literal of finite doubles. ``lit`` would make one JVM call per element."""

    def to_sql(value: Sequence | float) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, Sequence)
            else f"{float(value)!r}D"
        )

    return F.expr(to_sql(values))


def one_hot(index: Column, value: Column, length: int) -> Column:
    """Return an array of ``length`` elements with ``value`` at ``index`` and zeros elsewhere."""
    return F.array_insert(F.array_repeat(F.lit(0.0), length - 1), index + 1, value)


def total(vector: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda x, y: x * y))
