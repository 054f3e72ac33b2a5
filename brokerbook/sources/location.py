"""Path utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Glob pattern matching the entries that are visible to Spark readers.
VISIBLE_GLOB = "[!_.]*"


@dataclass(frozen=True)
class Location:
    """A file or directory. This class handles only paths and small metadata files; Spark reads and writes the data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def url(self) -> str:
        """Return the fully qualified path, including the scheme and host."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_empty_folder(self) -> bool:
        """Return whether this is a directory with no entries visible to Spark readers."""
        return self._file_system.isDirectory(self._hadoop_path) and not self._matches(
            VISIBLE_GLOB
        )

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        )

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def draft(self) -> Location:
        """Return a unique staging path in this directory, hidden from Spark readers until it is moved."""
        return self / f"_draft-{uuid4().hex}"

    def move_to(self, target: Location) -> None:
        """Move to `target` with a single rename, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        staging_file = self.draft()
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder:
    """A newly created, uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, parent: Location):
        self.location = (parent / f"temporary-{uuid4().hex}").make_folder()
        self.location._file_system.deleteOnExit(self.location._hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately rather than on application exit."""
        self.location._file_system.delete(self.location._hadoop_path, True)
        self.location._file_system.cancelDeleteOnExit(self.location._hadoop_path)
