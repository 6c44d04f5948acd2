"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted paths in a directory, skipping hidden entries as Spark's readers do."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return [
            f"{directory}/{name}"
            for name in sorted(names)
            if not name.startswith(("_", "."))
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_unique_folder(self, parent_dir: str, prefix: str) -> str:
        directory = f"{parent_dir}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        return directory

    def make_temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        directory = self.make_unique_folder(parent_dir, prefix)
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def short_lived_folder(self, parent_dir: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory that is deleted when the context exits."""
        directory = self.make_unique_folder(parent_dir, prefix)
        try:
            yield directory
        finally:
            self._system.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
