"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_WRITER_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")


class Folder:
    """A folder on any file system the session can access. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._make_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._entry(name))

    def passed_over(self) -> Iterator[tuple[str, str]]:
        """Recursively yield ``(uri, reason)`` for each entry that Spark's readers silently skip."""
        statuses = list(self._fs.globStatus(self._make_path(self.location)) or [])
        num_roots = len(statuses)
        for index, status in enumerate(statuses):
            path = status.getPath()
            name = path.getName()
            if index >= num_roots and name.startswith(("_", ".")):
                if not name.startswith(_WRITER_MARKERS) and not name.endswith(".crc"):
                    yield _to_uri(path), "hidden name"
            elif status.isDirectory():
                statuses += self._fs.listStatus(path)
            elif not status.getLen():
                yield _to_uri(path), "empty file"

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        destination = self._entry(new_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def make_subfolder(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._fs.mkdirs(self._entry(name))
        return self.path(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named temporary folder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        location = self.make_subfolder(name)
        self._fs.deleteOnExit(self._entry(name))
        return location

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a folder with :meth:`make_temporary` and delete it when the context exits."""
        temp_path = self.make_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._make_path(temp_path), True)

    def _entry(self, name: str):
        return self._make_path(self.path(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []


def _to_uri(path) -> str:
    """Format a Hadoop path as a URI matching Spark's ``_metadata.file_path``."""
    return path.toUri().toString().replace(":///", ":/", 1)
