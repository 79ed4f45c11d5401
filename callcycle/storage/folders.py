"""File system operations that Spark's readers and writers don't cover.

They use the session's Hadoop configuration, so any path that Spark can read is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def size(self, up_to: int) -> int:
        """Return the total size in bytes, capped at ``up_to``. Listing stops at the cap."""
        files = self._fs.listFiles(self._path, True)
        total_bytes = 0
        while total_bytes < up_to and files.hasNext():
            total_bytes += files.next().getLen()
        return min(total_bytes, up_to)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def child_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def passing_folder(self) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
