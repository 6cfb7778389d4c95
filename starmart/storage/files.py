"""Lightweight file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the session's Hadoop configuration. Used for metadata only, not table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def is_folder(self) -> bool:
        """Whether the path is a directory rather than a single file."""
        return self._fs.getFileStatus(self._hadoop_path(self.path)).isDirectory()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, name: str) -> int:
        """Return the number of entries in the subfolder ``name``, or 0 if it doesn't exist."""
        return len(self._fs.listStatus(self._child(name))) if self.exists(name) else 0

    def matches(self, name: str, prefix: str) -> list[str]:
        """Return the sorted entries of the subfolder ``name`` that start with ``prefix``."""
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if entry.startswith(prefix))

    def size(self, name: str) -> int:
        """Return the size of the file or folder ``name`` in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes when the file or folder ``name`` is rewritten or gains files."""
        summary = self._fs.getContentSummary(self._child(name))
        modified_at = self._fs.getFileStatus(self._child(name)).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create the file ``name`` by writing and renaming a temporary file, so readers never see a partial write."""
        temp_path = self._child(f"_unfinished-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the block exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
