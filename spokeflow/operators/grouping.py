"""Grouping by high-cardinality keys, where there are nearly as many groups as rows.

Spark keeps a task's groups in memory, both before and after the shuffle, and the task count is set by configuration.
With high-cardinality keys, partial aggregation barely reduces the data, so memory per task grows with the input.
"""

from pyspark.sql import DataFrame, GroupedData

from spokeflow.session import task_count

# About 600,000 trips in Parquet.
INPUT_BYTES_PER_TASK = 8 << 20

_UNKNOWN_SIZE = (1 << 63) - 1


def _input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the source tables from plan statistics, skipping unknown sizes. No rows are read."""
    tables = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(tables.apply(i).stats().sizeInBytes()) for i in range(tables.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def group_by_sized_partitions(
    df: DataFrame, *keys: str, ordered: bool = False
) -> GroupedData:
    """Group by ``keys`` with enough partitions that each task aggregates a bounded amount of input.

    An input too large for the session's parallelism is repartitioned by key before aggregation. With ``ordered``
    it is range-partitioned, which costs an extra scan to sample the keys.
    """
    spark = df.sparkSession
    n_tasks = 1 + _input_bytes(df) // INPUT_BYTES_PER_TASK
    if n_tasks <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return df.groupBy(*keys)
    repartition = df.repartitionByRange if ordered else df.repartition
    return repartition(max(n_tasks, task_count(spark)), *keys).groupBy(*keys)
