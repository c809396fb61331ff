"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import is_local_mode
from spokeflow.sources.folders import Folder

Store = Callable[[DataFrame], DataFrame]

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="spokeflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root or _local_root()


def _create_temp_folder(spark: SparkSession) -> tuple[str, Callable[[], object]]:
    root = _shared_root(spark)
    name = f"spokeflow-{uuid.uuid4().hex}"
    return f"{root}/{name}", Folder(spark, root).make_temporary(name)


def _write_and_read(frame: DataFrame, path: str, long_lists: bool) -> DataFrame:
    frame.write.options(**(_SMALL_ROW_GROUP_OPTIONS if long_lists else {})).parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _create_temp_folder(spark)[0]


def materialize(frame: DataFrame, *, long_lists: bool = False) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    Downstream plans also get accurate size statistics, so Spark broadcasts it only if it is small. Spark reads
    thousands of rows per batch, so set ``long_lists`` to write smaller row groups when rows hold large arrays.
    """
    return _write_and_read(
        frame, f"{scratch_folder(frame.sparkSession)}/rows", long_lists
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialize` variant for multi-step jobs and delete its tables when the context exits.

    Within the context, Spark also deletes each step's shuffle files as soon as the step completes, so peak
    disk usage is that of the largest step rather than the sum of all steps.
    """
    folder, cleanup = _create_temp_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield lambda frame: _write_and_read(
            frame, f"{folder}/{uuid.uuid4().hex}", long_lists=True
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        cleanup()
