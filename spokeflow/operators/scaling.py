"""Invertible scalers defined by a ``center`` and a ``spread``: scaled = (value - center) / spread."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.columns import as_column


class Scaler(NamedTuple):
    """Scaling parameters, held as columns for per-group scaling and as scalars otherwise."""

    center: Column | float
    spread: Column | float

    def scale(self, value: Column | str) -> Column:
        """Subtract ``center`` from the value and divide by ``spread``."""
        return (as_column(value) - self.center) / self.spread

    def unscale(self, value: Column | str) -> Column:
        """Convert a scaled value back to its original units."""
        return as_column(value) * self.spread + self.center


def _replace_zero_scale(spread: Column) -> Column:
    return F.when(spread == 0, 1.0).otherwise(spread)


def min_max_scaler(low: Column | str, high: Column | str) -> Scaler:
    """Build a scaler that maps ``low`` to 0 and ``high`` to 1. A constant column maps to 0."""
    return Scaler(as_column(low), _replace_zero_scale(as_column(high) - as_column(low)))


def robust_scaler(value: Column | str, window: WindowSpec | None = None) -> Scaler:
    """Build a scaler from the exact median and interquartile range, computed as aggregates or over ``window``."""
    quartiles = F.percentile(value, [0.25, 0.5, 0.75])
    if window is not None:
        quartiles = quartiles.over(window)
    return Scaler(quartiles[1], _replace_zero_scale(quartiles[2] - quartiles[0]))


def train_test_label(
    position: Column, size: Column | int, train_percent: int
) -> Column:
    """Label the first ``train_percent`` percent of ``size`` rows (rounded up) "train" and the rest "test"."""
    return F.when(position * 100 < size * train_percent, "train").otherwise("test")
