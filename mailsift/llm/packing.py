"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, each piece of a sequence has a linear cost (dense layers) and a quadratic
cost (attention). Workers wait for the most expensive sequence in a step, so costs are balanced greedily: documents are
assigned, longest first, to the lowest-cost sequence with enough free space.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsift.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    iter_slices,
    unpack,
)
from mailsift.llm.columns import valid_utf8_text, text_or_empty
from mailsift.llm.plain_words import PlainWordEncoder
from mailsift.llm.tokenizing import SharedTokenizer, load_tokenizer

ENCODE_WORDS = 8192
POOL_SEQUENCES = 2048

_CHUNK_SCHEMA = "doc_id long, version long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, copy int, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens, and ``end_id`` is the EOS token appended to each document.

    At ``break_even`` tokens, attention costs as much as the dense layers; that is about six times the hidden size.
    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is packed independently.
    """

    capacity: int = 4096
    end_id: int = 2
    break_even: int = 12_288
    pool_bytes: int = 4 * 2**20

    def __post_init__(self):
        if min(self.capacity, self.break_even, self.pool_bytes) < 1 or self.end_id < 0:
            raise ValueError("sizes must be at least 1, and end_id at least 0")

    def cost(self, length):
        """Return a piece's cost in units of one token's dense-layer cost. ``length`` may be a number or a Column."""
        return length + length * length / self.break_even


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per piece, with its document and sequence positions and its ``ids`` as little-endian uint32.

    The text is tokenised once and the ids are shuffled once. A document is split only if it exceeds the capacity or
    fits in no sequence of its pool, so each pool has less than one sequence of padding.

    Null or empty text produces only the EOS token. Rows that share a ``doc_id``, including null, are all packed, and
    ``copy`` numbers them from 0. Other columns are dropped. The result does not depend on partitioning.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    shared_tokenizer = SharedTokenizer(
        docs.sparkSession, tokenizer, _make_segment_encoder
    )
    id_dtype = (
        np.uint16
        if max(config.end_id, *tokenizer.get_vocab().values()) < 2**16
        else np.uint32
    )
    n_pools = (
        docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // config.pool_bytes + 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _split_to_capacity(
                    batch[row_slice],
                    *shared_tokenizer.memo()(batch["text"][row_slice]),
                    config,
                    id_dtype,
                )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for chunks in _iter_bounded_tables(
            batches, POOL_SEQUENCES * config.capacity * np.dtype(id_dtype).itemsize
        ):
            pieces = _assign_to_sequences(chunks, next_sequence_id, config, id_dtype)
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield from pieces.to_batches()

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("version"),
        valid_utf8_text().alias("text"),
    )
    chunks = texts.mapInArrow(encode_batches, _CHUNK_SCHEMA).withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    )
    # Order longest first so that all chunks of a row get the same copy number.
    copy_window = Window.partitionBy("pool", "doc_id", "start").orderBy(
        F.desc("doc_tokens"), "version"
    )
    numbered_chunks = chunks.repartition("pool").withColumn(
        "copy", F.row_number().over(copy_window) - 1
    )
    return numbered_chunks.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def to_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence with unpadded ``ids``, piece ``lengths`` for the attention mask, and ``cost``."""
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "length")))
        .getField("length")
        .alias("lengths"),
        F.sum(config.cost(F.col("length"))).alias("cost"),
    )


def assign(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack items into the fewest sequences, yielding (item, start, length, sequence, offset).

    Item lengths must not exceed the capacity.
    """
    n_sequences = -(-sum(lengths) // config.capacity)
    costs = [0.0] * n_sequences
    free_space = [config.capacity] * n_sequences
    # Sequences that cannot fit the current item stay in a max-heap keyed by free space until a shorter item fits.
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    space_heap = []

    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        remaining = lengths[item]
        while remaining:
            while space_heap and -space_heap[0][0] >= remaining:
                _, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (costs[sequence], sequence))
            while cost_heap and free_space[cost_heap[0][1]] < remaining:
                _, sequence = heapq.heappop(cost_heap)
                heapq.heappush(space_heap, (-free_space[sequence], sequence))
            _, sequence = heapq.heappop(cost_heap or space_heap)
            piece_length = min(remaining, free_space[sequence])
            yield item, lengths[
                item
            ] - remaining, piece_length, sequence, config.capacity - free_space[
                sequence
            ]
            remaining -= piece_length
            costs[sequence] += config.cost(piece_length)
            free_space[sequence] -= piece_length
            if free_space[sequence]:
                heapq.heappush(space_heap, (-free_space[sequence], sequence))


def _make_segment_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    plain_encoder = PlainWordEncoder(tokenizer)
    id_list_type = pa.list_(pa.uint32())

    def encode_with_tokenizer(segments: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            segments.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], id_list_type)

    def encode(segments: pa.Array) -> pa.Array:
        is_plain = plain_encoder.accepts(segments)
        parts = [pa.array([], id_list_type)]
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        for indices, encode_fn in (
            (plain_indices, plain_encoder.encode),
            (fallback_indices, encode_with_tokenizer),
        ):
            parts += [
                encode_fn(segments.take(indices[start : start + ENCODE_WORDS]))
                for start in range(0, len(indices), ENCODE_WORDS)
            ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([plain_indices, fallback_indices]), kind="stable")
        )

    return encode


def _split_to_capacity(
    docs: pa.RecordBatch,
    encoded_segments: pa.ListArray,
    segment_offsets: np.ndarray,
    config: PackingConfig,
    id_dtype: type,
) -> pa.RecordBatch:
    doc_offsets = lengths_to_offsets(encoded_segments.value_lengths().to_numpy())[
        segment_offsets
    ]
    ids = np.insert(
        encoded_segments.flatten().to_numpy().astype(id_dtype),
        doc_offsets[1:],
        config.end_id,
    )
    doc_tokens = np.diff(doc_offsets) + 1
    n_chunks = -(-doc_tokens // config.capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_chunks)
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * config.capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, config.capacity)
    keys = {name: docs[name].take(doc_indices) for name in ("doc_id", "version")}
    return pa.record_batch(
        {
            **keys,
            "start": starts,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pack(ids, lengths_to_offsets(lengths)),
        }
    )


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if skew from a heavily duplicated id makes it too large."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        *full_slices, last_slice = iter_slices(table["ids"], max_bytes)
        yield from (table[row_slice] for row_slice in full_slices)
        buffered = table[last_slice].to_batches()
    yield pa.Table.from_batches(buffered)


def _assign_to_sequences(
    chunks: pa.Table, first_sequence_id: int, config: PackingConfig, id_dtype: type
) -> pa.Table:
    ids, chunk_offsets = unpack(chunks["ids"], id_dtype)
    assignments = sorted(
        assign(np.diff(chunk_offsets).tolist(), config),
        key=lambda assignment: assignment[3:],
    )
    chunk_indices, starts, lengths, sequences, offsets = np.array(
        assignments, np.int64
    ).T
    piece_tokens = [
        ids[start : start + length]
        for start, length in zip(
            chunk_offsets[chunk_indices] + starts, lengths, strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "copy": chunks["copy"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + starts,
            "length": lengths,
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            "sequence_id": first_sequence_id + sequences,
            "offset": offsets,
            "ids": pack(
                np.concatenate(piece_tokens, dtype="<u4"), lengths_to_offsets(lengths)
            ),
        }
    )
