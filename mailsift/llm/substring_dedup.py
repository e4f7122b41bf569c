"""Exact substring deduplication: remove long substrings that also occur in an earlier document (Lee et al., 2022).

A single corpus-wide suffix array cannot be distributed, so the text is sharded to co-locate identical windows:

1. A window's *anchor* is its minimizer: the half-window with the smallest hash. If the anchor occurs in no other
   document, neither does the window.
2. The remaining windows are keyed by their anchor's *home*, a block of one of the documents that contain it. Adjacent
   windows of a copied passage share a home, so they are shuffled as one *segment*. Identical segments are deduplicated.
3. Segments are hash-partitioned into shards by home. A shard's suffix array identifies the windows that occur in an
   earlier document.
4. The segments of a hot anchor are salted across several shards. Spans with no earlier match in their own shard go
   through these steps a second time, with each window as its own anchor.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    changes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    mix64,
    iter_slices,
    stable_argsort,
    unpack,
)
from mailsift.llm.chunks import (
    CHUNK_BYTES,
    DuplicateHashStats,
    map_with_duplicate_stats,
)
from mailsift.llm.columns import (
    ROW_KEY,
    WIDE_HASH_COLUMNS,
    to_keyed_rows,
    let,
    row_key,
    wide_hash,
    unpack_row_with_results,
)
from mailsift.llm.induced_sort import sorted_suffixes
from mailsift.llm.spill import (
    SpillablePriorityQueue,
    Spill,
    SpillableDeque,
    SpillableArray,
)
from mailsift.llm.stages import checkpoint_and_release_shuffle
from mailsift.session import get_checkpoint_dir
from mailsift.sources.filesystem import Location

HOME_BYTES = 512
SEGMENT_WINDOWS = 1024
PERIODIC_WINDOWS = 60
SCAN_BYTES = 2**15
SEPARATOR = 256
SPREAD = 4

_SEGMENT_SCHEMA = (
    "rank long, version long, start long, home long, salts long, bytes binary"
)
_RUN_SCHEMA = "high long, low long, first long, last long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``width`` is the minimum length of a duplicate, in bytes. The other settings do not affect the result.

    Each shard has about ``shard_bytes`` of text. Sorting one keeps up to ``memory_bytes`` of tuples in memory and
    spills the rest to the session's checkpoint directory. Anchors in more than ``hot_docs`` documents are salted.
    """

    width: int = 50
    shard_bytes: int = 2 * 2**20
    memory_bytes: int = 128 * 2**20
    hot_docs: int = 4096
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self):
        if (
            min(
                self.width,
                self.shard_bytes,
                self.memory_bytes,
                self.hot_docs,
                self.chunk_bytes,
            )
            < 1
        ):
            raise ValueError("all settings must be at least 1")
        if self.width > SCAN_BYTES:
            raise ValueError(f"width must be at most {SCAN_BYTES}")


def find_duplicate_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``ROW_KEY`` and the maximal duplicate ``spans`` (``start``, ``end``) for each document that has any.

    A byte of the UTF-8 text is a duplicate if it lies in a window that also occurs in a document with a smaller
    ``doc_id``. Windows never cross documents and are compared against the original input. Repeats within one id are
    ignored, null ids rank last, and null texts and texts shorter than a window have no duplicates.
    """
    duplicates = _find_duplicate_windows(docs, (search.width + 1) // 2, search)
    return checkpoint_and_release_shuffle(
        _merged(
            duplicates.selectExpr(
                *ROW_KEY, "first AS start", f"last + {search.width} AS end"
            )
        )
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans`` (possibly empty) and ``kept`` (the remaining bytes, which may split characters) to every row."""
    joined = to_keyed_rows(docs).join(spans.hint("shuffle_hash"), ROW_KEY, "left")
    doc_spans = F.coalesce("spans", F.array())

    def concat_remaining_bytes(data: Column) -> Column:
        starts = F.array_prepend(doc_spans["end"], 0)
        ends = F.array_append(doc_spans["start"], F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return unpack_row_with_results(
        joined,
        spans=doc_spans,
        kept=let(
            F.coalesce("row.text", F.lit("")).cast("binary"), concat_remaining_bytes
        ),
    )


def drop_duplicate_substrings(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`."""
    return remove_spans(docs, find_duplicate_spans(docs, search))


def _find_duplicate_windows(
    docs: DataFrame, anchor: int, search: SubstringDedupConfig
) -> DataFrame:
    """Return ``ROW_KEY``, ``first`` and ``last`` for each run of duplicate windows, using ``anchor``-byte anchors."""
    list_hashes = partial(_list_anchors, anchor, search)
    split_segments = partial(_split_into_segments, anchor, search)
    candidates = map_with_duplicate_stats(
        docs, list_hashes, split_segments, _SEGMENT_SCHEMA, search.chunk_bytes
    )
    segments = checkpoint_and_release_shuffle(
        candidates.select("*", *wide_hash("bytes"))
    )
    distinct = checkpoint_and_release_shuffle(
        segments.groupBy(*WIDE_HASH_COLUMNS, "home", "salts", "bytes").agg(
            F.min("rank").alias("rank")
        )
    )

    runs = _search_shards(distinct, search)
    salted_segments = distinct.filter("salts > 1")
    if salted_segments.count():
        unmatched_spans = checkpoint_and_release_shuffle(
            _extract_unmatched_spans(salted_segments, runs, search.width)
        )
        span_locations = unmatched_spans.select(*row_key(), *WIDE_HASH_COLUMNS, "start")
        # An anchor at every byte means about 8x as many anchors, so shrink the chunks to match.
        second_pass_config = replace(
            search, hot_docs=sys.maxsize, chunk_bytes=search.chunk_bytes // 8 + 1
        )
        second_pass_runs = _find_duplicate_windows(
            unmatched_spans, search.width, second_pass_config
        ).join(span_locations, ROW_KEY)
        runs = runs.union(
            second_pass_runs.selectExpr(
                *WIDE_HASH_COLUMNS, "start + first", "start + last"
            )
        )

    # In a segment's earliest document only the matched runs are duplicates; in later ones the whole segment is.
    full_run = F.array(
        F.struct(
            F.lit(0).alias("first"), (F.length("bytes") - search.width).alias("last")
        )
    )
    first_occurrences = distinct.select(
        *WIDE_HASH_COLUMNS, F.col("rank").alias("holder"), full_run.alias("whole")
    )
    segment_runs = checkpoint_and_release_shuffle(
        first_occurrences.join(_group_runs_by_segment(runs), WIDE_HASH_COLUMNS, "left")
    )
    occurrences = segments.select(*WIDE_HASH_COLUMNS, *ROW_KEY, "start").join(
        segment_runs, WIDE_HASH_COLUMNS
    )
    duplicates = occurrences.selectExpr(
        *ROW_KEY, "start", "inline(if(rank > holder, whole, runs))"
    )
    return duplicates.selectExpr(
        *ROW_KEY, "start + first AS first", "start + last AS last"
    )


def _search_shards(segments: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Find each segment's runs of windows that also occur in an earlier document within the same shard."""
    spark = segments.sparkSession
    spill_dir = Location(spark, get_checkpoint_dir(spark)).qualified()
    n_shards = (
        segments.select(F.sum(F.length("bytes"))).first()[0] or 0
    ) // search.shard_bytes + 1

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            with Spill(spill_dir, search.memory_bytes) as spill:
                yield from _search_shard(shard, search.width, spill)

    salted_key = F.xxhash64("home", F.pmod("high", "salts"))
    sharded = segments.select(
        F.pmod(salted_key, F.lit(n_shards)).alias("shard"),
        "rank",
        *WIDE_HASH_COLUMNS,
        "bytes",
    )
    # Sorting costs far more per byte than reading, so use more partitions than the data size would suggest.
    n_partitions = SPREAD * min(
        n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ordered = sharded.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "rank"
    )
    return checkpoint_and_release_shuffle(
        ordered.mapInArrow(search_partition, _RUN_SCHEMA)
    )


def _group_runs_by_segment(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*WIDE_HASH_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")
    )


def _extract_unmatched_spans(
    segments: DataFrame, runs: DataFrame, width: int
) -> DataFrame:
    """Return the gaps between matched runs as texts of the segment's earliest document, with ``start`` in the segment."""
    matched_runs = F.coalesce("runs", F.array())
    n_windows = F.length("bytes") - width + 1
    gaps = F.arrays_zip(
        F.array_prepend(matched_runs["last"], -1),
        F.array_append(matched_runs["first"], n_windows),
    )
    joined = segments.join(_group_runs_by_segment(runs), WIDE_HASH_COLUMNS, "left")
    gap_rows = joined.select(
        *WIDE_HASH_COLUMNS, "rank", "bytes", F.inline(gaps).alias("before", "after")
    )
    text_expr = (
        f"string(substring(bytes, before + 2, after - before + {width - 2})) AS text"
    )
    return gap_rows.filter("before + 1 < after").selectExpr(
        *WIDE_HASH_COLUMNS, "before + 1 AS start", "rank AS doc_id", text_expr
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("start") > prev_max_end)
    islands = flagged.withColumn("island", F.count_if("opens").over(window_spec))
    merged = islands.groupBy(*ROW_KEY, "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, anchor_length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, document index, start and end of each run of windows that share an anchor."""
    run_starts = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for scan_start in range(0, len(data) - width + 1, SCAN_BYTES):
        candidates = _hash_substrings(
            data[scan_start : scan_start + SCAN_BYTES + width - 1], anchor_length
        )
        minimizers = candidates & ~np.uint64(0xFFFF) | np.arange(
            len(candidates), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, width - anchor_length + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        is_run_start = changes(minimizers)
        low, high = np.searchsorted(offsets, [scan_start, scan_start + len(minimizers)])
        is_run_start[offsets[low:high] - scan_start] = True
        local_starts = np.flatnonzero(is_run_start)
        run_starts.append(scan_start + local_starts)
        hashes.append(candidates[minimizers[local_starts].astype(np.uint16)])

    run_starts = np.concatenate(run_starts)
    hashes = np.concatenate(hashes)
    doc_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(data))[1:], offsets[doc_indices + 1] - width + 1
    )
    in_bounds = run_starts < run_ends
    # Anchor hashes are minima and therefore skew low. Rehash them for a uniform distribution.
    return (
        mix64(hashes[in_bounds]),
        doc_indices[in_bounds],
        run_starts[in_bounds],
        run_ends[in_bounds],
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        256 ** min(length, 8) - 1
    )
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for start in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes = mix64(hashes + words[start : start + len(hashes)])
    return hashes


def _list_anchors(
    anchor: int, search: SubstringDedupConfig, chunk: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct anchor hashes and candidate homes. A document's candidates share one priority."""
    data, offsets = unpack(chunk["text"])
    hashes, doc_indices, run_starts, _ = _find_anchor_runs(
        data, offsets, anchor, search.width
    )
    _, unique_indices = np.unique(
        hashes + mix64(doc_indices.astype(np.uint64)), return_index=True
    )
    priorities = mix64(
        chunk["rank"].to_numpy().astype(np.uint64) + np.uint64(1)
    ).astype(np.uint32)
    homes = priorities[doc_indices] + (
        (run_starts - offsets[doc_indices]) // HOME_BYTES
    ).astype(np.uint32)
    return hashes[unique_indices], homes[unique_indices]


def _split_into_segments(
    anchor: int,
    search: SubstringDedupConfig,
    chunk: pa.Table,
    look_up: Callable[[np.ndarray], DuplicateHashStats],
) -> pa.Table:
    data, offsets = unpack(chunk["text"])
    hashes, *locations = _find_anchor_runs(data, offsets, anchor, search.width)
    doc_counts, homes = look_up(hashes)
    salts = -(-doc_counts // search.hot_docs)
    hashes, doc_indices, run_starts, run_ends, homes, salts = (
        column[doc_counts > 1] for column in (hashes, *locations, homes, salts)
    )

    is_segment_start = (
        changes(doc_indices)
        | changes(homes)
        | changes(salts)
        | (run_starts != np.roll(run_ends, 1))
    )
    starts, stops = (
        run_starts[is_segment_start],
        run_ends[np.roll(is_segment_start, -1)],
    )
    # Text with a short period is the slowest to sort. Split it into small segments, most of which get deduplicated.
    is_periodic = (
        np.add.reduceat(~changes(hashes), np.flatnonzero(is_segment_start)) > 1
    )
    max_windows = np.where(is_periodic, PERIODIC_WINDOWS, SEGMENT_WINDOWS)
    n_parts = -((starts - stops) // max_windows)
    run_indices, stops, max_windows = (
        np.repeat(column, n_parts)
        for column in (np.flatnonzero(is_segment_start), stops, max_windows)
    )
    starts = run_starts[run_indices] + max_windows * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    lengths = np.minimum(stops - starts, max_windows) + search.width - 1
    return pa.table(
        {
            **{name: chunk[name].take(doc_indices[run_indices]) for name in ROW_KEY},
            "start": starts - offsets[doc_indices[run_indices]],
            "home": homes[run_indices],
            "salts": salts[run_indices],
            "bytes": pack(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
    )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(changes(batch["shard"].to_numpy())).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], width: int, spill: Spill
) -> Iterator[pa.RecordBatch]:
    """Find duplicate runs in one shard. Segments must be sorted by rank, so earlier documents have lower positions."""
    segment_tables, table_ends = [], []

    def concat_segments() -> Iterator[np.ndarray]:
        size, last_rank, doc_start = 0, None, 0
        for part in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["bytes"], spill.batch)
        ):
            (data, offsets), ranks = unpack(part["bytes"]), part["rank"].to_numpy()
            bounds = size + offsets + np.arange(len(offsets))
            is_doc_start = changes(ranks)
            is_doc_start[0] = ranks[0] != last_rank
            doc_starts = np.maximum.accumulate(
                np.where(is_doc_start, bounds[:-1], doc_start)
            )
            size = bounds[-1]
            last_rank = ranks[-1]
            doc_start = doc_starts[-1]
            segment_hashes = (part[name].to_numpy() for name in WIDE_HASH_COLUMNS)
            segment_tables.append(SpillableDeque(spill))
            segment_tables[-1].append(
                np.column_stack(
                    [*segment_hashes, bounds[:-1], bounds[1:] - 1, doc_starts]
                )
            )
            table_ends.append(size)
            yield np.insert(data.astype(np.int16), offsets[1:], SEPARATOR)

    text = SpillableArray(spill, concat_segments())
    by_position = SpillablePriorityQueue(spill, table_ends)
    for duplicates in _iter_duplicate_positions(sorted_suffixes(text), width):
        by_position.push(duplicates.take(stable_argsort(duplicates[:, 0]), axis=0))

    for table, bucket in zip(segment_tables, by_position.lanes, strict=True):
        hash_highs, hash_lows, starts, ends, doc_starts = table.pop_oldest().T
        if bucket:
            duplicates = bucket.pop_oldest()
            positions, earliest = duplicates.take(
                stable_argsort(duplicates[:, 0]), axis=0
            ).T
            segment_indices = np.searchsorted(starts, positions, "right") - 1
            is_duplicate = (earliest < doc_starts[segment_indices]) & (
                positions + width <= ends[segment_indices]
            )
            positions = positions[is_duplicate]
            segment_indices = segment_indices[is_duplicate]
            is_run_start = changes(positions - np.arange(len(positions)))
            windows = positions - starts[segment_indices]
            segment_indices = segment_indices[is_run_start]
            columns = [
                hash_highs[segment_indices],
                hash_lows[segment_indices],
                windows[is_run_start],
                windows[np.roll(is_run_start, -1)],
            ]
            yield pa.record_batch(columns, [*WIDE_HASH_COLUMNS, "first", "last"])


def _iter_duplicate_positions(
    suffixes: Iterator[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield batches of (position, earliest position) for every occurrence of a window after its first."""

    def pair_with_earliest(rows: np.ndarray) -> np.ndarray:
        group_starts = np.flatnonzero(rows[:, 1] < width)
        earliest = np.repeat(
            np.minimum.reduceat(rows[:, 0], group_starts),
            np.diff(group_starts, append=len(rows)),
        )
        return np.column_stack([rows[:, 0], earliest]).compress(
            earliest < rows[:, 0], axis=0
        )

    pending = np.zeros((0, 2), np.int32)
    for batch in suffixes:
        pending = np.concatenate([pending, batch])
        complete, pending = np.split(
            pending, np.flatnonzero(pending[:, 1] < width)[-1:]
        )
        yield pair_with_earliest(complete)
    yield pair_with_earliest(pending)
