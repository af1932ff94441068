"""Directory operations with atomic publishing on any Hadoop-compatible file system.

Output is written to a hidden staging directory and then renamed into place, so readers never see
partial writes. This requires atomic directory renames and a single writer per directory at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path with the file system operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        if not self._files.isDirectory(self._location):
            return []
        matches = self._files.globStatus((self / pattern)._location) or []
        return sorted(entry.getPath().getName() for entry in matches)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(f"{prefix}*"))
        return sorted(
            int(suffix) for suffix in suffixes if re.fullmatch("[0-9]+", suffix)
        )

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging directory, and delete anything left in it on exit."""
        staging_dir = self / f"_staging/{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._location, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a staging directory that is renamed to the subdirectory ``name`` on success."""
        with self.staging() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self / name)

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return max(self.numbers("v"), default=0)

    def at_version(self, version: int) -> Folder:
        """Return the directory for a version. Version 0 is this directory itself."""
        return self / _format_version_name(version) if version else self

    def current(self) -> Folder:
        """Return the directory for the latest version."""
        return self.at_version(self.version())

    def replacing(self) -> AbstractContextManager[Folder]:
        """Stage a new version and publish it on success. Earlier versions are retained."""
        return self.publishing(_format_version_name(self.version() + 1))


def _format_version_name(version: int) -> str:
    return f"v{version:06d}"
