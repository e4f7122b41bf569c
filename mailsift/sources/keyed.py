"""Primary-key tables with upsert support, and incrementally maintained summaries of them."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.bounded import collect_if_small
from mailsift.operators.changes import latest_per_key
from mailsift.operators.joins import broadcast_if_small, semi_join, measure_size_bytes
from mailsift.session import materialize
from mailsift.sources.versions import VersionedTable

BUCKET_BYTES = 256 * 2**20

# Limits on the keys and buckets a lookup pushes down as filters. If both are exceeded, it scans the full snapshot.
MAX_PUSHDOWN_KEYS = 256
MAX_PUSHDOWN_BUCKETS = 50_000

# Every COMPACTION_INTERVAL upserts, compact if the pending upserts have reached this fraction of the snapshot size.
COMPACTION_INTERVAL = 50
COMPACTION_RATIO = 0.1

# A snapshot's partition column name encodes its bucket count, e.g. bucket_of_400.
_BUCKET_PREFIX = "bucket_of_"


class KeyedTable:
    """A merge-on-read table: a full snapshot plus later upserts. Reads return the latest row per key by ``order``.

    Each upsert writes only its own rows as a single new version, so it is atomic. Large snapshots are
    hash-partitioned by key and sorted within each file, so finding the rows replaced by a small upsert only
    requires reading a few Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys, self.order = list(keys), list(order)
        self._copies = VersionedTable(spark, f"{path}/copies")
        self._upserts = VersionedTable(spark, f"{path}/upserts")

    def version(self) -> int | None:
        """Return the current version (0 on creation, incremented per upsert), or None if the table does not exist."""
        upsert_version = self._upserts.latest()
        return self._copies.latest() if upsert_version is None else upsert_version

    def create(self, df: DataFrame, expected_bytes: int = 0) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self.version() is None:
            self._write_copy(0, df, expected_bytes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        base_version = self._copies.latest(version)
        snapshot = self._read_copy(base_version)
        upserts = self._upserts.read_all(base_version, version)
        if upserts is None:
            return snapshot
        unchanged = snapshot.join(
            broadcast_if_small(upserts.select(*self.keys)), self.keys, "left_anti"
        )
        return unchanged.unionByName(self._latest(upserts))

    def find(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up the rows matching the keys in ``keys_df``, which is evaluated more than once."""
        return self._latest(self._history(keys_df, version))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Keys must be unique, and no row may precede the stored row for its key by ``order``."""
        previous_version = self.version()
        if previous_version is None:
            df = materialize(df)
            self.create(df, measure_size_bytes(df))
            return
        version = previous_version + 1
        self._upserts.write(version, df)
        if version % COMPACTION_INTERVAL == 0:
            base_version = self._copies.latest()
            base_bytes = self._copies.size(after=base_version - 1)
            upsert_bytes = self._upserts.size(after=base_version)
            if upsert_bytes >= COMPACTION_RATIO * base_bytes:
                self._write_copy(version, self.read(), base_bytes + upsert_bytes)

    def merge(self, df: DataFrame) -> None:
        """Upsert new or newer rows, ignoring duplicate and stale ones. No version is added if nothing changes."""
        updates = self._latest(df)
        if self.version() is not None:
            updates = materialize(updates)
            sort_key = f"struct({', '.join(self.order)})"
            existing = (
                self._history(updates)
                .groupBy(*self.keys)
                .agg(F.expr(f"max({sort_key}) AS _stored"))
            )
            joined = updates.join(existing.hint("merge"), self.keys, "left")
            updates = materialize(
                joined.filter(f"_stored IS NULL OR {sort_key} > _stored").drop(
                    "_stored"
                )
            )
            if updates.isEmpty():
                return
        self.upsert(updates)

    def changes(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pre-images and post-images of the rows upserted between two versions."""
        upserts = self._upserts.read_all(start_version, end_version)
        return self.find(upserts, start_version), self._latest(upserts)

    def _history(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return all rows matching ``keys_df`` from the last snapshot and later upserts. Supports column pruning."""
        base_version = self._copies.latest(version)
        snapshot = self._read_copy(base_version, keys_df)
        upserts = self._upserts.read_all(base_version, version)
        return semi_join(
            snapshot if upserts is None else snapshot.unionByName(upserts),
            keys_df.select(*self.keys),
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(n_buckets))

    def _write_copy(self, version: int, df: DataFrame, expected_bytes: int) -> None:
        n_buckets = math.ceil(expected_bytes / BUCKET_BYTES)
        if n_buckets <= 1:
            self._copies.write(version, df)
            return
        bucket_col = f"{_BUCKET_PREFIX}{n_buckets}"
        # Unlike repartition, the rebalance hint lets Spark split a bucket across tasks based on its actual size.
        bucketed = df.hint("rebalance", n_buckets, *self.keys).withColumn(
            bucket_col, self._bucket(n_buckets)
        )
        self._copies.write(
            version, bucketed.sortWithinPartitions(bucket_col, *self.keys), [bucket_col]
        )

    def _read_copy(self, version: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, pruning by ``keys_df`` where possible. The result may still include other keys."""
        snapshot = self._copies.read(version)
        bucket_col = snapshot.columns[-1]
        if not bucket_col.startswith(_BUCKET_PREFIX):
            return snapshot
        if keys_df is not None:
            bucket = self._bucket(int(bucket_col.removeprefix(_BUCKET_PREFIX)))
            if (
                buckets := collect_if_small(
                    keys_df.select(bucket).distinct(), MAX_PUSHDOWN_BUCKETS
                )
            ) is not None:
                snapshot = snapshot.filter(
                    f"{bucket_col} IN ({', '.join(str(idx) for (idx,) in buckets) or 'NULL'})"
                )
            if keys := collect_if_small(
                keys_df.select(self.keys[0]).distinct(), MAX_PUSHDOWN_KEYS
            ):
                snapshot = snapshot.filter(
                    _equals_any(self.keys[0], [key for (key,) in keys])
                )
        return snapshot.drop(bucket_col)


def _equals_any(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities. Parquet skips pages per value, but treats a long IN list as one range."""
    if len(values) == 1:
        return F.col(column) == values[0]
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])


class BatchTotals:
    """Running aggregates by key, updated exactly once per streaming micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Mapping[str, str],
    ):
        """``combine`` maps each value column to its SQL aggregate function, such as ``sum`` or ``min``."""
        self._table = KeyedTable(spark, path, keys, ["batch"])
        self._totals = [
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, agg_fn in {**combine, "batch": "max"}.items()
        ]

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add a batch's totals idempotently. Upserts are atomic, so one row from the batch proves it was committed."""
        df = materialize(df.withColumn("batch", F.lit(batch_id).cast("long")))
        if self._table.version() is not None:
            existing = materialize(self._table.find(df))
            if not existing.filter(F.col("batch") >= batch_id).isEmpty():
                return
            df = df.unionByName(existing).groupBy(*self._table.keys).agg(*self._totals)
        self._table.upsert(df)

    def read(self) -> DataFrame | None:
        """Return the current totals, or None before the first batch."""
        return (
            None if self._table.version() is None else self._table.read().drop("batch")
        )


def refresh_summary(
    summary: VersionedTable,
    table: KeyedTable,
    summarize: Callable[[DataFrame], DataFrame],
    sum_cols: Sequence[str],
) -> None:
    """Incrementally refresh an additive summary of ``table`` from the rows changed since the last refresh.

    ``summarize`` groups table rows and returns the ``sum_cols`` for each group. Contributions of replaced rows are
    subtracted, those of upserted rows are added, and all-zero groups are dropped. Each summary is written under the
    table version it reflects, so this is safe to retry after a failure at any point.
    """
    table_version = table.version()
    summary_version = summary.latest()
    if table_version == summary_version:
        return
    if summary_version is None:
        summary.write(table_version, summarize(table.read(table_version)))
        return
    replaced, upserted = table.changes(summary_version, table_version)
    retractions = summarize(replaced).withColumns(
        {name: F.expr(f"-{name}") for name in sum_cols}
    )
    combined = (
        summary.read(summary_version)
        .unionByName(summarize(upserted))
        .unionByName(retractions)
    )
    totals = combined.groupBy(*combined.drop(*sum_cols).columns).agg(
        *(F.expr(f"sum({c}) AS {c}") for c in sum_cols)
    )
    summary.write(
        table_version, totals.filter(" OR ".join(f"{name} != 0" for name in sum_cols))
    )
