"""Paths on any Hadoop-compatible file system, and atomic publishing of directories.

Output is written to a hidden staging directory and then renamed, so an interrupted job never
exposes partial output to readers. This requires a file system with atomic renames.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

STAGING_DIR = "_drafts"
REPLACED_DIR = "_replaced"


def generate_unique_name() -> str:
    """Generate a unique name for a directory or table."""
    return uuid.uuid4().hex[:16]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class Location:
    """A path to a file or directory, which need not exist."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(raw_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self._text}/{name}")

    def _at(self, qualified_path: str) -> Location:
        location = copy.copy(self)
        location._text = qualified_path
        vars(location).pop("_path", None)
        return location

    @cached_property
    def _path(self):
        return self._hadoop_path(self._text)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent().toString())

    @property
    def pattern(self) -> str:
        return escape_glob(self._text)

    @property
    def plain_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def must_exist(self) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"The input path does not exist: {self}")
        return self

    def names(self) -> list[str]:
        """List this directory's entry names, sorted, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Joining the names in the JVM takes a few Py4J calls; a loop would take three per entry.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> Location:
        """Create this directory and its parents if needed, and return it."""
        if not self.exists():
            self._files.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(f"Another writer has already made {target}")
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def new_draft(self) -> Location:
        """Return a unique, hidden staging path under this directory for uncommitted output."""
        return self / f"{STAGING_DIR}/{generate_unique_name()}"

    def publish_once(self, write: Callable[[str], None]) -> None:
        """Atomically publish the output of ``write`` here, unless this path already exists."""
        if not self.exists():
            staging_dir = self.parent.new_draft()
            write(str(staging_dir))
            staging_dir.move_to(self)

    def publish_anew(self, write: Callable[[str], None]) -> None:
        """Publish the output of ``write`` here, replacing any previous output.

        Previous output stays in place until the write completes, then moves to a hidden sibling
        directory. Raises ``FileExistsError`` if the path holds anything but Spark part files.
        """
        if self.is_file() or not all(name.startswith("part-") for name in self.names()):
            raise FileExistsError(
                f"{self} holds something other than an earlier export"
            )
        staging_dir = self.parent.new_draft()
        write(str(staging_dir))
        if self.exists():
            self.move_to(
                self.parent / f"{REPLACED_DIR}/{self.name}-{generate_unique_name()}"
            )
        staging_dir.move_to(self)
