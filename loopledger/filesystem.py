"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the path of the matching entry whose name sorts last, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.uri())

    def rename(self, path: str) -> None:
        """Rename this file or directory. Raise FileExistsError if the target already exists."""
        target = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise FileExistsError(path)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path.suffix(f"/{pattern}")) or []


class UniqueDirectory(Location):
    """A uniquely named directory owned by this run. Cleanup is restricted to these directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_entry(self, name: str) -> None:
        """Delete a file or subdirectory that this run wrote to the directory."""
        self._system.delete(self._path.suffix(f"/{name}"), True)

    def discard_on_exit(self) -> None:
        """Create the directory now and delete it when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
