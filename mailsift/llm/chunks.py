"""Find hashes that occur in multiple documents, for workloads with roughly one hash per word.

One row per hash would cost ten times the space and time of the hash itself. Instead, the corpus is partitioned into
chunks and the hashes into as many buckets, and records are shuffled between them in packed messages (``parcels``).
When a high chunk count would make messages too small, intermediate shuffle rounds merge and repartition them.

Each chunk pre-aggregates to one record per hash, so a hash that occurs in every document does not become a hot key.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from mailsift.llm.arrays import changes, pack, stable_argsort, unpack
from mailsift.llm.columns import ROW_KEY, row_key, text_or_empty

CHUNK_BYTES = 4 * 2**20

# Maximum number of messages sent by one chunk, intermediate group or bucket.
FAN_OUT = 4096

_FIELDS = ("chunk", "bucket", "key", "count", "label")
_MESSAGE_SCHEMA = ", ".join(["address long", *(f"`{name}` binary" for name in _FIELDS)])

Records = dict[str, np.ndarray]


class DuplicateHashStats(NamedTuple):
    """Document count and minimum label for each hash.

    Only part of each hash is compared, so rare collisions can inflate a count. A count is never too low, and is
    the same for every occurrence of the hash.
    """

    counts: np.ndarray
    labels: np.ndarray


def map_with_duplicate_stats(
    docs: DataFrame,
    extract_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    process_chunk: Callable[
        [pa.Table, Callable[[np.ndarray], DuplicateHashStats]], pa.Table
    ],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count duplicate hashes, then map each chunk with those counts. Both passes share one shuffle of the texts.

    A chunk is a table of ``ROW_KEY``, ``text`` and ``n_rows``, the number of rows with that key. ``extract_hashes``
    returns its 64-bit hashes, deduplicated per document, and a 32-bit label for each. ``process_chunk`` receives the
    same chunk and a lookup function for its hashes, and returns rows matching ``schema``.

    Beyond a few terabytes, chunk size grows with the square root of the corpus size (28 MB at 100 TB), so the partial
    counts for a single hash never outnumber the records in a typical bucket.
    """
    total_bytes = docs.select(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    num_chunks = min(total_bytes // chunk_bytes, math.isqrt(total_bytes // 8)) + 1

    def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket in the high 32 bits, followed by the low 32 bits of the hash."""
        return (hashes >> 32) % num_chunks << 32 | hashes & 0xFFFFFFFF

    def aggregate_chunk(chunk: pa.Table) -> Records:
        hashes, labels = extract_hashes(chunk)
        keys = hashes_to_keys(hashes)
        order = np.argsort(keys)
        starts = np.flatnonzero(changes(keys[order]))
        keys = keys[order[starts]]
        return {
            "chunk": np.full(len(keys), chunk["chunk"][0].as_py()),
            "bucket": keys >> 32,
            "key": keys,
            "count": np.diff(starts, append=len(order)),
            "label": np.minimum.reduceat(labels[order], starts),
        }

    def process_with_stats(chunk: pa.Table, parcels: pa.Table) -> pa.Table:
        stats = _deserialize_records(parcels)
        keys = stats["bucket"].astype(np.uint64) << 32 | stats["key"]
        order = np.argsort(keys, kind="stable")
        sorted_keys = np.append(keys[order], np.uint64(2**64 - 1))
        counts = np.append(stats["count"][order], 1)
        labels = np.append(stats["label"][order], 0)

        def lookup_stats(hashes: np.ndarray) -> DuplicateHashStats:
            query_keys = hashes_to_keys(hashes)
            indices = np.searchsorted(sorted_keys, query_keys)
            indices[sorted_keys[indices] != query_keys] = -1
            return DuplicateHashStats(counts[indices], labels[indices])

        return process_chunk(chunk, lookup_stats)

    keyed_df = docs.select(*row_key(), text_or_empty().alias("text"))
    chunked_df = keyed_df.withColumn(
        "chunk", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_chunks))
    ).repartition("chunk")
    key_window = Window.partitionBy("chunk", *ROW_KEY).orderBy("version")
    counted_df = chunked_df.withColumns(
        {
            "n_rows": F.count("*").over(key_window),
            "nth": F.row_number().over(key_window),
        }
    )
    chunks = counted_df.filter("nth = n_rows").drop("nth").groupBy("chunk")
    buckets = _shuffle_records(chunks, aggregate_chunk, "chunk", "bucket", num_chunks)
    return chunks.cogroup(
        _shuffle_records(
            buckets, _aggregate_duplicate_hashes, "bucket", "chunk", num_chunks
        )
    ).applyInArrow(process_with_stats, schema)


def _aggregate_duplicate_hashes(parcels: pa.Table) -> Records:
    """Return a bucket's records for duplicate hashes, with counts and labels aggregated across all chunks."""
    partials = _deserialize_records(parcels)
    order = stable_argsort(partials["key"])
    starts = np.flatnonzero(changes(partials["key"][order]))
    totals = np.add.reduceat(partials["count"][order], starts, dtype=np.int64).clip(
        max=2**32 - 1
    )
    min_labels = np.minimum.reduceat(partials["label"][order], starts)
    sizes = np.diff(starts, append=len(order))
    duplicate_indices = order[np.repeat(totals > 1, sizes)]
    sizes = sizes * (totals > 1)
    duplicates = {
        name: partials[name][duplicate_indices] for name in ("chunk", "bucket", "key")
    }
    return duplicates | {
        "count": np.repeat(totals, sizes),
        "label": np.repeat(min_labels, sizes),
    }


def _shuffle_records(
    groups: GroupedData,
    make_records: Callable[[pa.Table], Records],
    source_field: str,
    dest_field: str,
    count: int,
) -> GroupedData:
    """Apply ``make_records`` to each group and shuffle the results as packed messages grouped by ``dest_field``.

    Each round replaces one more leading digit of the source id with the matching digit of the destination id.
    """
    num_rounds = max(math.ceil(math.log(count, FAN_OUT)), 1)
    radix = math.ceil(count ** (1 / num_rounds))

    def make_router(
        get_records: Callable[[pa.Table], Records], stride: int
    ) -> Callable[[pa.Table], pa.Table]:
        def route_records(table: pa.Table) -> pa.Table:
            records = {
                name: values.astype(np.uint32)
                for name, values in get_records(table).items()
            }
            addresses = (
                records[dest_field]
                - records[dest_field] % stride
                + records[source_field] % stride
            )
            order = np.argsort(addresses, kind="stable")
            starts = np.flatnonzero(changes(addresses[order]))
            packed = {
                name: pack(records[name][order], np.append(starts, len(order)))
                for name in _FIELDS
            }
            return pa.table(
                {"address": addresses[order[starts]].astype(np.int64), **packed}
            )

        return route_records

    for rounds_left in reversed(range(num_rounds)):
        groups = groups.applyInArrow(
            make_router(make_records, radix**rounds_left), _MESSAGE_SCHEMA
        ).groupBy("address")
        make_records = _deserialize_records
    return groups


def _deserialize_records(parcels: pa.Table) -> Records:
    return {name: unpack(parcels[name], np.uint32)[0] for name in _FIELDS}
