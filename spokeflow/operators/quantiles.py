"""Exact quantiles of integer columns by iterative histogram refinement, without a sort.

Spark's ``percentile`` gathers all distinct values in one task, which runs out of memory on ID columns.
Here each pass counts a few thousand bins and narrows to the one containing the target rank. Any 64-bit
column converges within six passes, and most need two. Only bin counts are shuffled or collected.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HISTOGRAM_BITS = 12


class ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` containing ``size`` of a column's values."""

    column: str
    low: int
    high: int
    size: int


def _compute_histograms(
    df: DataFrame, ranges: Sequence[ValueRange], weight: Column
) -> dict[ValueRange, list[ValueRange]]:
    """Compute the non-empty bins of every range in a single scan and return them in ascending order."""
    values = F.array(
        *(
            F.when(F.col(r.column).between(r.low, r.high), F.col(r.column))
            for r in ranges
        )
    )
    bit_shifts = F.lit(
        [max((r.high - r.low).bit_length() - _HISTOGRAM_BITS, 0) for r in ranges]
    )
    bins = (
        df.select(F.posexplode(values).alias("span", "value"), weight.alias("weight"))
        .filter("value IS NOT NULL")
        .groupBy(
            "span",
            F.call_function("shiftright", F.col("value"), bit_shifts[F.col("span")]),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
        )
        .select("span", "low", "high", "size")
    )
    histograms: dict[ValueRange, list[ValueRange]] = {r: [] for r in ranges}
    for range_index, *bin_stats in sorted(bins.collect()):
        histograms[ranges[range_index]].append(
            ValueRange(ranges[range_index].column, *bin_stats)
        )
    return histograms


def _find_range_for_rank(
    histograms: Mapping[ValueRange, list[ValueRange]],
    value_range: ValueRange,
    rank: int,
) -> ValueRange:
    """Return the narrowest known range containing the value at zero-based ``rank`` within ``value_range``."""
    for bin_range in histograms.get(value_range, []):
        if rank < bin_range.size:
            return _find_range_for_rank(histograms, bin_range, rank)
        rank -= bin_range.size
    if value_range in histograms:
        raise RuntimeError("the table changed while its quantiles were being computed")
    return value_range


def exact_quantiles(
    df: DataFrame,
    column_ranges: Sequence[ValueRange],
    probabilities: Sequence[float],
    weight: Column | int = 1,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles for each column, given its full value range.

    Each row is counted ``weight`` times.
    """
    targets = [
        (column_range, round_func(probability * (column_range.size - 1)))
        for column_range in column_ranges
        for probability in probabilities
        for round_func in (math.floor, math.ceil)
    ]
    histograms: dict[ValueRange, list[ValueRange]] = {}

    def get_unresolved_ranges() -> list[ValueRange]:
        return sorted(
            r
            for r in {_find_range_for_rank(histograms, *target) for target in targets}
            if r.low < r.high
        )

    def interpolate_quantile(column_range: ValueRange, probability: float) -> float:
        position = probability * (column_range.size - 1)
        lower = _find_range_for_rank(histograms, column_range, math.floor(position)).low
        upper = _find_range_for_rank(histograms, column_range, math.ceil(position)).low
        return lower + (upper - lower) * (position % 1)

    while ranges := get_unresolved_ranges():
        histograms |= _compute_histograms(df, ranges, F.lit(weight))
    return {
        r.column: [
            interpolate_quantile(r, probability) for probability in probabilities
        ]
        for r in column_ranges
    }
