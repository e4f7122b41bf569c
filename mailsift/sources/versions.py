"""Versioned Parquet tables that can be replaced or appended to without modifying existing files.

Each write goes to a new directory, ``v<number>-<attempt>``, and is committed only once Spark writes its ``_SUCCESS``
marker. An interrupted job therefore does not affect readers, even on object stores. Versions are never deleted, and a
table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.sources.filesystem import Location, literal_glob

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-\w+")
_LAYOUT_FILE = "_layout.json"


class VersionedTable:
    """A table of numbered, committed versions in one directory. ``notes`` is metadata stored with each write."""

    def __init__(self, spark: SparkSession, path: str, notes: dict | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.notes = notes

    def latest(self, max_version: int | None = None) -> int | None:
        """Return the latest version number, at most ``max_version`` if given, or None if there is none."""
        return next((version for version, _ in self._complete(-1, max_version)), None)

    def folder(self, version: int | None = None) -> str:
        """Return the directory of a version (default: latest). External readers can load it as plain Parquet."""
        for _, version_dir in self._complete(
            -1 if version is None else version - 1, version
        ):
            return version_dir
        raise FileNotFoundError(
            f"no complete version{'' if version is None else f' {version}'} under {self.path}"
        )

    def write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a version and return its directory. Retrying with the same version and rows is safe."""
        version_dir = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        layout = {
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "notes": self.notes,
        }
        Location(self.spark, f"{version_dir}/{_LAYOUT_FILE}").write_text(
            json.dumps(layout)
        )
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(version_dir)
        return version_dir

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version, superseding earlier ones, and return it read back from storage."""
        latest = self.latest()
        return self._load(
            [self.write(0 if latest is None else latest + 1, df, partition_by)]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest)."""
        return self._load([self.folder(version)])

    def stored_notes(self, version: int | None = None) -> dict | None:
        """Return the metadata stored with a version (default: latest)."""
        return self._layout(self.folder(version)).get("notes")

    def read_all(
        self, after: int = -1, max_version: int | None = None
    ) -> DataFrame | None:
        """Return the union of versions in ``(after, max_version]``, or None if none exist. Unpartitioned tables only."""
        version_dirs = [
            version_dir for _, version_dir in self._complete(after, max_version)
        ]
        return self._load(version_dirs) if version_dirs else None

    def size(self, after: int = -1) -> int:
        """Return the total storage size in bytes of the versions newer than ``after``."""
        return sum(
            Location(self.spark, version_dir).size()
            for _, version_dir in self._complete(after, None)
        )

    def _complete(
        self, after: int, max_version: int | None
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and directory of one committed attempt per version in the range, newest first."""
        root = Location(self.spark, self.path)
        attempts = defaultdict(list)
        for name in root.names() if root.exists() else []:
            if match := _VERSION_DIR_PATTERN.fullmatch(name):
                attempts[int(match[1])].append(f"{self.path}/{name}")
        for version in sorted(attempts, reverse=True):
            if version > after and (max_version is None or version <= max_version):
                for version_dir in sorted(attempts[version]):
                    if Location(self.spark, f"{version_dir}/_SUCCESS").exists():
                        yield version, version_dir
                        break

    def _layout(self, version_dir: str) -> dict:
        return json.loads(
            Location(self.spark, f"{version_dir}/{_LAYOUT_FILE}").read_text()
        )

    def _load(self, version_dirs: Sequence[str]) -> DataFrame:
        layout = self._layout(version_dirs[0])
        schema = StructType.fromJson(layout["schema"])
        df = self.spark.read.schema(schema).parquet(*map(literal_glob, version_dirs))
        if not layout["partition_by"]:
            return df
        # Spark returns partition columns last and reads empty-string partition values as null.
        return df.fillna("", layout["partition_by"]).select(*schema.names)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the latest version of the table at ``path`` and return it read back from storage."""
    return VersionedTable(df.sparkSession, path).publish(df, partition_by)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return VersionedTable(spark, path).read()
