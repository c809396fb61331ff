"""Consecutive row indexing without a single-partition sort."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


class IndexedRows(NamedTuple):
    """Materialized rows indexed from 0 to ``size - 1``."""

    rows: DataFrame
    size: int


def add_row_index(df: DataFrame, sort_key: str, index_col: str) -> IndexedRows:
    """Add a zero-based ``index_col`` ordered by ``sort_key``, which must be unique.

    Rows are range-partitioned, sorted and materialized. Only the partition sizes are collected,
    to convert per-partition row numbers into global indices.
    """
    sorted_df = materialize(
        df.repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
        .withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({index_col}, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition_id, 0)
            for partition_id in range(max(sizes, default=0) + 1)
        ),
    ]
    offset_sql = f"array({', '.join(map(str, offsets))})[{partition_id_sql}]"
    return IndexedRows(
        sorted_df.withColumn(
            index_col, F.expr(f"{offset_sql} + {index_col} % {1 << _ROW_BITS}")
        ),
        offsets[-1],
    )
