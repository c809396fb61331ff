"""Directory operations on any file system that Spark can write to."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names of this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.contains(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._child(subdir))
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at a path relative to this directory."""
        return self._file_system.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._file_system.createNewFile(self._child(name))

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def make(self, name: str) -> Callable[[], object]:
        """Create a subdirectory, which must not already exist, and return a function that deletes it."""
        if self.contains(name):
            raise FileExistsError(name)
        subdir_path = self._child(name)
        self._file_system.mkdirs(subdir_path)
        return lambda: self._file_system.delete(subdir_path, True)

    def make_temporary(self, name: str) -> Callable[[], object]:
        """Like :meth:`make`, but also mark the subdirectory for deletion when the application exits."""
        cleanup = self.make(name)
        self._file_system.deleteOnExit(self._child(name))
        return cleanup
