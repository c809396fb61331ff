"""Spark session setup and helpers for partitioning, concurrency and caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most jobs begin with the same stages. These three settings let them share the compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect job results."""
    builder = SparkSession.builder.appName("spokeflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local_mode(spark):
        # Local mode cannot add executors, so Spark's default of 200 partitions would only add overhead.
        n_partitions = min(n_partitions, 2 * n_cores)
    return max(n_partitions, n_cores)


def spread_by(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin if there are none, before a model fit or an explode.

    The partition count is explicit because adaptive query execution sees only the small input size and
    would coalesce it into one task.
    """
    return frame.repartition(task_count(frame.sparkSession), *keys)


def repartition_small_scan(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan with fewer partitions than cores before expensive parsing. Larger scans are unchanged.

    A stream has no partitions yet, so its size is taken from ``sized_like``, a batch read of the same files.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(n_cores) if n_partitions < n_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
