"""Distributed listing and reading of large numbers of small files.

Spark's file sources index every file on the driver. Here paths are DataFrame rows, so no process holds them all.
"""

import os
import sys
from collections.abc import Iterator
from itertools import batched
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATHS_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20


class FileTree:
    """A directory tree. Each ``path`` is binary and relative to the root; directory paths end in a slash."""

    def __init__(self, filesystem: fs.FileSystem, root: str):
        self._filesystem = filesystem
        self._root = f"{root.rstrip('/')}/".encode()
        self._is_mounted = isinstance(filesystem, fs.LocalFileSystem)

    @classmethod
    def at(cls, root: str) -> Self | None:
        """Return the tree rooted at a fully qualified Hadoop path, or None if PyArrow cannot access it."""
        if root.startswith("file:"):
            return cls(fs.LocalFileSystem(), root.removeprefix("file:"))
        try:
            filesystem, path = fs.FileSystem.from_uri(
                quote(root.replace("s3a://", "s3://", 1), safe="/:@")
            )
            return (
                cls(filesystem, path)
                if filesystem.get_file_info(path).type == fs.FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def children(self, directories: DataFrame, kind: fs.FileType) -> DataFrame:
        """List the ``path`` of each direct child of type ``kind``, excluding those Spark treats as hidden."""

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                (parent, name)
                for parent in _iter_paths(batches)
                for name in self._names(parent, kind)
            )
            suffix = b"/" if kind == fs.FileType.Directory else b""
            paths = (
                parent + name + suffix
                for parent, name in entries
                if not _is_hidden(name)
            )
            for path_batch in batched(paths, PATHS_PER_BATCH):
                yield pa.record_batch({"path": path_batch})

        return directories.mapInArrow(list_partition, "path binary")

    def read(self, files: DataFrame) -> DataFrame:
        """Return the ``path`` and full ``content`` of each file."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, buffered_bytes = [], 0
            for path in _iter_paths(batches):
                content = self._content(path)
                rows.append({"path": path, "content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= BYTES_PER_BATCH or len(rows) == PATHS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        return files.mapInArrow(read_partition, "path binary, content binary")

    def _names(self, directory: bytes, kind: fs.FileType) -> Iterator[bytes]:
        if self._is_mounted:
            # Unlike PyArrow's listing, os.scandir yields entries lazily.
            with os.scandir(self._root + directory) as entries:
                for entry in entries:
                    if (
                        entry.is_dir()
                        if kind == fs.FileType.Directory
                        else entry.is_file()
                    ):
                        yield entry.name
        else:
            entries = self._filesystem.get_file_info(
                fs.FileSelector((self._root + directory).decode())
            )
            yield from (
                entry.base_name.encode() for entry in entries if entry.type == kind
            )

    def _content(self, path: bytes) -> bytes:
        if self._is_mounted:
            with open(self._root + path, "rb", buffering=0) as file:
                return file.read()
        with self._filesystem.open_input_stream(
            (self._root + path).decode(), compression=None
        ) as file:
            return file.read()


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        yield from batch["path"].to_pylist()


def _is_hidden(name: bytes) -> bool:
    return (
        name.startswith(b".")
        or (name.startswith(b"_") and b"=" not in name)
        or name.endswith(b"._COPYING_")
    )
