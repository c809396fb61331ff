"""Broadcast helpers that check the estimated size before broadcasting."""

from collections.abc import Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spokeflow.periods import Period

JOIN_SIDE_LIMIT_BYTES = 64 << 20


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``max_rows`` fixed-width rows fit the size limit, otherwise a sort-merge join."""
    can_broadcast = max_rows * 8 * (len(df.columns) + 1) <= JOIN_SIDE_LIMIT_BYTES
    return df.hint("broadcast" if can_broadcast else "merge")


def broadcast_hourly_matrix(
    hourly: DataFrame, columns: Sequence[str], period: Period
) -> Broadcast:
    """Broadcast a gap-free hourly series as an hours x columns matrix covering the period.

    The size is independent of the number of trips or stations: 70 kB per column per year.
    A period that exceeds the size limit is rejected before any data is collected.
    """
    if period.n_hours * 8 * (len(columns) + 1) > JOIN_SIDE_LIMIT_BYTES:
        raise ValueError(
            f"{len(columns)} columns over {period} are too large to share with every task"
        )
    table = (
        hourly.filter(period.contains("startdate"))
        .select("startdate", *columns)
        .toArrow()
        .sort_by("startdate")
    )
    if table.num_rows != period.n_hours:
        raise ValueError(
            f"the series has {table.num_rows} rows for the {period.n_hours} hours of {period}"
        )
    matrix = np.column_stack([table[name].to_numpy().astype(float) for name in columns])
    return hourly.sparkSession.sparkContext.broadcast(matrix)
