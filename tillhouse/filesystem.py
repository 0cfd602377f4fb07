"""Directory listing and marker file utilities for Hadoop-compatible file systems."""

import uuid
from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that does not know Spark's default file system."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's direct children, fetching the listing lazily."""
        path = self._hadoop_path(self.path)
        if self._system.isDirectory(path):
            entries = self._system.listStatusIterator(path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def first_data_file(self) -> str | None:
        """Return the name of the first listed file that Spark would read, or None."""
        return next(
            (name for name in self.names() if not name.startswith(("_", "."))), None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, which must exist."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._system.exists(self._hadoop_path(f"{self.path}/{name}"))

    def mark(self, name: str) -> None:
        """Write an empty marker file, creating the folder if necessary."""
        self._system.create(self._hadoop_path(f"{self.path}/{name}")).close()

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths of entries under the folder that match a glob pattern."""
        statuses = self._system.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]


class ManagedFolder(Folder):
    """A new, randomly named folder. Only managed folders can be deleted, and only by their creator."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._hadoop_path(self.path), True)
