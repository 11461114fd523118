"""File operations through the Hadoop FileSystem API.

Files and drops are published by rename, which is only atomic on a file system with real
directories: a local or network disk, HDFS, or an object store with a hierarchical namespace. On a flat
object store, readers may see a partial drop and concurrent writes to a table may go undetected.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

STAGING, SUPERSEDED = "_staging", "_superseded"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It only deletes its own temporary folders."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath().rstrip("/")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def parents(self, pattern: str) -> list[str]:
        """Return the :meth:`absolute` path of the parent folder of each glob match."""
        return [
            status.getPath().getParent().toUri().getPath()
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new temporary folder under ``parent`` and delete it on exit."""
        folder = f"{parent}/work-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def swap_in(self, staged_path: str | None, root: str, name: str) -> None:
        """Archive any existing ``root/name`` under ``_superseded``, then move ``staged_path`` into place if given."""
        if self.exists(f"{root}/{name}"):
            self.move(
                f"{root}/{name}",
                f"{root}/{SUPERSEDED}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}/{name}",
            )
        if staged_path is not None:
            self.move(staged_path, f"{root}/{name}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_path, path)

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._fs.globStatus(self._path(pattern)) or ()
