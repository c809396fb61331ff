"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old data before writing the new. Instead, each write goes to a new
numbered directory such as ``00000003-append-2022`` and becomes visible once its ``_COMMITTED`` marker
exists. Readers never see a partial write, and a load's label is committed atomically with its data.
This module deletes nothing: :meth:`Table.obsolete_folders` lists what a retention job may remove.

Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.sources.folders import Folder
from spokeflow.sources.scratch import scratch_folder

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(?:(replace)|append|since(\d{8}))-(\w*)")


class Commit(NamedTuple):
    """One commit directory. It supersedes earlier commits from number ``since`` on; 0 means a full overwrite."""

    number: int
    since: int
    label: str

    @property
    def span(self) -> int:
        """The number of writes this commit covers."""
        return self.number - self.since + 1

    @property
    def name(self) -> str:
        """The commit's directory name."""
        mode = {0: "replace", self.number: "append"}.get(
            self.since, f"since{self.since:08d}"
        )
        return f"{self.number:08d}-{mode}-{self.label}"


class Table:
    """A Parquet table with atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def labels(self) -> set[str]:
        """Return the labels of the active commits."""
        return {commit.label for commit in self._current_writes()}

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot, for tools that read the files directly."""
        return self._folders_of(self._current_writes())

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded and aborted writes, safe to delete once no reader uses them."""
        active_commits = self._current_writes()
        earlier_commits = (
            commit
            for commit in self._writes()
            if active_commits and commit.number < active_commits[-1].number
        )
        return [
            self._path_of(commit)
            for commit in earlier_commits
            if commit not in active_commits
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._load(self.folders())

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the data read back from storage."""
        self._commit(self._draft(df, self._next_write(label, since=0)))
        return self.read()

    def append(self, df: DataFrame, label: str = "") -> None:
        """Atomically append ``df``."""
        self._commit(self._draft(df, self._next_write(label)))

    def read_or_build(
        self, build: Callable[[], DataFrame], min_rows: int = 0
    ) -> DataFrame:
        """Read the table, or build it if missing. A result under ``min_rows`` rows is returned but not committed."""
        if self.exists():
            return self.read()
        pending_commit = self._draft(build(), self._next_write("", since=0))
        df = self._load([self._path_of(pending_commit)])
        if not min_rows or len(df.select().take(min_rows)) == min_rows:
            self._commit(pending_commit)
        return df

    def _path_of(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _folders_of(self, commits: list[Commit]) -> list[str]:
        return [self._path_of(commit) for commit in commits]

    def _writes(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Commit(
                int(match[1]), 0 if match[2] else int(match[3] or match[1]), match[4]
            )
            for match in matches
        ]

    def _current_writes(self) -> list[Commit]:
        """Return the committed writes that have not been superseded, oldest first."""
        active_commits = []
        for commit in reversed(self._writes()):
            if (
                not active_commits or commit.number < active_commits[-1].since
            ) and self._folder.contains(f"{commit.name}/{_COMMIT_MARKER}"):
                active_commits.append(commit)
        return active_commits[::-1]

    def _next_write(self, label: str, since: int | None = None) -> Commit:
        number = max((existing.number for existing in self._writes()), default=0) + 1
        commit = Commit(number, number if since is None else since, label)
        if not _COMMIT_NAME_PATTERN.fullmatch(commit.name):
            raise ValueError(
                f"a label holds only letters, digits and underscores, not {label!r}"
            )
        return commit

    def _draft(self, df: DataFrame, commit: Commit) -> Commit:
        self._save(df, self._path_of(commit))
        self.schema = df.schema
        return commit

    def _commit(self, commit: Commit) -> None:
        self._folder.touch(f"{commit.name}/{_COMMIT_MARKER}")

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders)


class BatchTable(Table):
    """A table of reloadable batches labelled ``<batch>_<version>``. Only each batch's latest load is visible."""

    def _current_writes(self) -> list[Commit]:
        return sorted(
            {
                commit.label.partition("_")[0]: commit
                for commit in super()._current_writes()
            }.values()
        )


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return the root directory for a job's tables: ``output_dir`` if given, otherwise a scratch directory."""
    return output_dir or scratch_folder(spark)


def table_name(name: str, *parameters: str | None) -> str:
    """Build the table name for a combination of parameters, escaping special characters."""
    parts = [name, *(parameter for parameter in parameters if parameter is not None)]
    return "-".join(
        re.sub(r"[^A-Za-z0-9_]", lambda match: f"~{ord(match[0]):x}~", part)
        for part in parts
    )
