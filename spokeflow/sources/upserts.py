"""Incremental Parquet upserts whose cost scales with the changed data rather than the table size."""

import uuid
from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.sources.folders import escape_glob
from spokeflow.sources.tables import Table, Commit

CombineFn = Callable[[DataFrame], DataFrame]

COMPACTION_FAN_IN = 8
_PARTITION_COLUMN = "part"


class UpsertTable(Table):
    """A merge-on-read table that stores upserts as delta commits. ``combine`` merges a key's rows across commits.

    Compaction is tiered: every 8th write compacts the previous seven, every 64th also the previous seven compacted
    commits, and so on. Each row is rewritten only a few times, and a million upserts leave at most 49 directories
    to read. Directories that this instance wrote and has since superseded are deleted at its next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: CombineFn | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._combine = combine
        self._removers: dict[Commit, Callable[[], object]] = {}

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed."""
        return self._combined(self._load(self.folders()))

    def merge(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key. This is a no-op if the latest commit has the same label."""
        active_commits = self._current_writes()
        if active_commits and active_commits[-1].label == label:
            return
        n_to_compact, span = 0, COMPACTION_FAN_IN
        while (
            len(active_commits) >= n_to_compact + COMPACTION_FAN_IN - 1
            and active_commits[-n_to_compact - COMPACTION_FAN_IN + 1].span < span
        ):
            n_to_compact = n_to_compact + COMPACTION_FAN_IN - 1
            span = span * COMPACTION_FAN_IN
        commit = self._next_write(
            label, since=active_commits[-n_to_compact].since if n_to_compact else None
        )
        if n_to_compact:
            for superseded in self._removers.keys() - set(active_commits):
                self._removers.pop(superseded)()
            df = self._combine(
                self._load(
                    self._folders_of(active_commits[-n_to_compact:])
                ).unionByName(df)
            )
        self._removers[commit] = self._folder.make(commit.name)
        self._commit(self._draft(df, commit))

    def _combined(self, df: DataFrame) -> DataFrame:
        return (
            self._combine(df)
            if self._combine and len(self._current_writes()) > 1
            else df
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.mode("append").parquet(folder)


class PartitionedTable(UpsertTable):
    """An upsert table with partition pruning. ``partition_expr`` maps a row's key to an integer such as its month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: CombineFn,
        partition_expr: Column,
    ) -> None:
        super().__init__(spark, path, schema, combine)
        self._partition = partition_expr

    def read_partitions(self, partition_values: Container[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._combined(
            self._load(
                [
                    folder
                    for folder in self.folders()
                    if int(folder.rpartition("=")[2]) in partition_values
                ]
            )
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` belong to."""
        affected_partitions = (
            df.select(self._partition).distinct().collect() if self.exists() else []
        )
        return self.read_partitions({value for (value,) in affected_partitions})

    def _folders_of(self, commits: list[Commit]) -> list[str]:
        entries = (
            (commit, name)
            for commit in commits
            for name in self._folder.names(commit.name)
        )
        return [
            f"{self._path_of(commit)}/{name}"
            for commit, name in entries
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _save(self, df: DataFrame, folder: str) -> None:
        # Rebalancing coalesces small partitions into one task and splits skewed ones across several.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
            folder
        )

    def _load(self, folders: list[str]) -> DataFrame:
        return super()._load(folders).drop(_PARTITION_COLUMN)


class BucketedTable(UpsertTable):
    """An upsert table bucketed by ``key``, so joins and windows on that key do not shuffle it.

    Spark supports bucketing only through its catalog, so the directories are temporarily registered as an
    external table for each write or to plan a scan. Rows are repartitioned by bucket on write. Setting
    ``few_keys_per_task`` skips that shuffle, for data where each task can afford to write one file per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        n_buckets: int,
        combine: CombineFn | None = None,
        few_keys_per_task: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, combine)
        self._definition = (
            f"({schema}) USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS"
        )
        self._buckets = None if few_keys_per_task else (n_buckets, key)
        self._columns = StructType.fromDDL(schema).names

    @contextmanager
    def _in_catalog(self, location: str) -> Iterator[str]:
        table_name = f"spokeflow_{uuid.uuid4().hex}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} {self._definition} LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _save(self, df: DataFrame, folder: str) -> None:
        df = df.select(self._columns)
        with self._in_catalog(
            f"{self._folder.address()}/{basename(folder)}"
        ) as table_name:
            (df.repartition(*self._buckets) if self._buckets else df).write.insertInto(
                table_name
            )

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return super()._load(folders)
        # This must be a single scan: Spark 4.1 incorrectly treats a union of bucketed scans as co-partitioned.
        pattern = f"{escape_glob(self._folder.address())}/{{{','.join(map(basename, folders))}}}"
        with self._in_catalog(pattern) as table_name:
            return self.spark.table(table_name).select(self._columns)
