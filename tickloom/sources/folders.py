"""Folder operations on any file system that Spark can read."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    size: int


@dataclass(frozen=True)
class Folder:
    """A path resolved using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_directory(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._location).isDirectory()
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        if not self.exists():
            return []
        # Join the paths in the JVM: a long-lived table has too many entries for one Py4J call each.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def usage(self) -> StorageUsage:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._file_system.getContentSummary(self._location)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def rename(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on a folder the caller has just written."""
        self._file_system.delete(self._location, True)
