"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from types import SimpleNamespace

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _java_helpers(context: SparkContext) -> SimpleNamespace:
    """Return cached JVM references, since resolving each name takes many Py4J calls."""
    apache = context._jvm.org.apache
    return SimpleNamespace(
        path=apache.hadoop.fs.Path,
        paths_of=apache.hadoop.fs.FileUtil.stat2Paths,
        array_text=apache.commons.lang3.ArrayUtils.toString,
    )


class Location:
    """A path in the session's Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = _java_helpers(spark.sparkContext)
        hadoop_path = self._java.path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text: str = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> Location:
        return self._at(f"{self._text}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return self._at(self._text.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self, pattern: str = "*") -> list[Location]:
        """Return sorted glob matches under this directory, or an empty list if it is missing."""
        return [self / name for name in self.find(pattern)]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        matches = self._fs.globStatus((self / pattern)._path)
        if matches is None:
            return []
        # Fetch the listing as a single "{path,path}" string, since each Py4J call is slow.
        listing = "," + self._java.array_text(self._java.paths_of(matches))[1:-1]
        return sorted(listing.split(f",{self._text}/")[1:])

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}.")

    @contextmanager
    def scratch_folder(self, prefix: str) -> Iterator[Location]:
        """Create a scratch subdirectory and delete it when the block succeeds.

        The library only deletes directories it has just created. On failure, the directory is kept
        for recovery or inspection.
        """
        scratch_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        scratch_dir.make_folder()
        yield scratch_dir
        self._fs.delete(scratch_dir._path, True)

    @property
    def _path(self) -> JavaObject:
        return self._java.path(self._text)

    def _at(self, uri: str) -> Location:
        location = copy.copy(self)
        location._text = uri
        return location
