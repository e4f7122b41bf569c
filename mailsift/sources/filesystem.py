"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def new_run_dir(parent: str) -> str:
    """Return a unique run directory path under ``parent``. Run directories sort chronologically."""
    return f"{parent.rstrip('/')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Location:
    """A Hadoop path to a file or directory, which may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme and without a trailing slash."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of this directory's direct children."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{self.qualified().rstrip('/')}/")[1:]

    def folders(self) -> list[str]:
        """List the names of the immediate subdirectories."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
