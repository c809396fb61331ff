"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into every filter and projection that references it.

    The optimizer inlines a plain column wherever it is used, but a generator acts as an optimization barrier.
    """
    return F.explode_outer(F.array(value))


def most_frequent(name: str) -> Column:
    """Aggregate a numeric column to its mode, taking the smallest on ties. Adding zero normalizes -0.0 to 0.0."""
    return F.mode(F.col(name) + 0.0, deterministic=True)


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]
