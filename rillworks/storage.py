"""Path utilities for any file system that Spark can access: HDFS, an object store or a mounted disk."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


class Folder:
    """A path on a Hadoop file system. For metadata operations and small files only; datasets go through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    @property
    def scheme(self) -> str:
        return self._file_system.getUri().getScheme()

    @property
    def uri(self) -> str:
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme. Unlike :attr:`uri`, it is not percent-encoded."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def total_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this directory that match ``pattern``, sorted by path."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [
            Folder(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def read_bytes(self) -> bytes:
        """Read the contents of a small file at this path."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def remove(self) -> None:
        """Delete the directory recursively. Callers should only delete directories that they created."""
        self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, whose parent must exist."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_once(self, write_fn: Callable[[str], object]) -> Folder:
        """Return the committed subdirectory, first calling ``write_fn`` with a new one if none has been committed.

        Each attempt writes to its own directory and is committed by a marker file. A crash therefore exposes no
        partial output to readers and requires no cleanup before a retry.
        """
        if markers := self.glob(f"*/{_FINISHED}"):
            return markers[0].parent
        attempt_dir = self / uuid4().hex
        write_fn(attempt_dir.path)
        (attempt_dir / _FINISHED).write_bytes(b"")
        return attempt_dir

    def finished(self, pattern: str) -> dict[str, Folder]:
        """Return the committed :meth:`write_once` output of each subdirectory matching ``pattern``, keyed by name."""
        attempt_dirs = [
            marker.parent for marker in self.glob(f"{pattern}/*/{_FINISHED}")
        ]
        return {
            attempt_dir.parent.name: attempt_dir
            for attempt_dir in reversed(attempt_dirs)
        }
