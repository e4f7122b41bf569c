"""Order MinHash fingerprints (Marçais et al., 2019), whose similarity decreases with the edit distance between texts.

Plain MinHash treats a text as a set. Here k-mer occurrences are numbered, so frequency matters, and each signature
slot hashes its minimal k-mers in text order, so reordering passages matters too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import (
    WORD_PATTERN,
    count_below,
    let,
    with_struct_fields,
    words,
)

_LOW_32_MASK = 2**32 - 1


def signature(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    token: str = WORD_PATTERN,
) -> Column:
    """Compute the Order MinHash signature as an array of ``slots`` integers, independently for each row.

    A k-mer is ``k`` consecutive matches of ``token``: words by default, characters with ``(?s).``. A shorter text
    yields a single k-mer of all its tokens, so null, empty and blank texts share one signature.

    Slot ``j`` orders the numbered k-mers by their hash minus ``j / slots`` of the hash range, with wraparound. All
    slots therefore share one sort, and the cost is O(n log n) in the length of the text.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be at least 1")
    slot_offsets = F.expr(
        f"array({', '.join(f'{(slot * 2**32 // slots - 2**31) << 32}L' for slot in range(slots))})"
    )

    def hash_kmers(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(tokens, start + offset) for offset in range(k))
            ),
        )

    def compute_slot(kmers: Column, ring: Column, start: Column) -> Column:
        ring_indices = F.sequence(
            start, start + F.least(F.size(ring), F.lit(tuple_size)) - 1
        )
        sorted_positions = F.sort_array(
            F.transform(ring_indices, lambda i: _entry_position(ring[i % F.size(ring)]))
        )
        return F.hash(F.transform(sorted_positions, lambda position: kmers[position]))

    def compute_slots(kmers: Column, ring: Column) -> Column:
        starts = F.transform(slot_offsets, lambda offset: count_below(ring, offset))
        return F.transform(starts, lambda start: compute_slot(kmers, ring, start))

    kmer_hashes = let(words(F.coalesce(text, F.lit("")), token), hash_kmers)
    return let(
        kmer_hashes,
        lambda kmers: let(
            _kmer_occurrence_entries(kmers), lambda ring: compute_slots(kmers, ring)
        ),
    )


def with_signature(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "signature",
    **options: int | str,
) -> DataFrame:
    """Add or replace ``output_col`` with the :func:`signature` of the column ``text``. Requires no shuffle.

    The signature is computed once, however many downstream expressions use it. Null texts are treated as empty. Ids
    are not read, so null ids and duplicate rows pass through.
    """
    return with_struct_fields(
        docs, F.struct(signature(F.col(text), **options).alias(output_col))
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots in which two signatures match."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(slots: Column) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        slots,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(_LOW_32_MASK)), 8, "0"),
    )
    return F.lower(F.concat_ws("", hex_slots))


def _kmer_occurrence_entries(kmers: Column) -> Column:
    """Return one packed entry per position, sorted by the hash of (k-mer, occurrence number)."""

    def number_occurrences(entries: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            return ~_entry_hash(F.get(entries, i)).eqNullSafe(
                _entry_hash(F.get(entries, i - 1))
            )

        def number_within_groups(bounds: Column) -> Column:
            ends = F.slice(bounds, 2, F.size(bounds))
            return F.flatten(
                F.transform(
                    ends, lambda end, group: F.sequence(F.lit(1), end - bounds[group])
                )
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(entries)), is_group_boundary),
            number_within_groups,
        )

    def rehash(entry: Column, occurrence: Column) -> Column:
        return _pack_entry(
            F.xxhash64(_entry_hash(entry), occurrence), _entry_position(entry)
        )

    sorted_entries = F.sort_array(F.transform(kmers, _pack_entry))
    return let(
        sorted_entries,
        lambda entries: F.sort_array(
            F.zip_with(entries, number_occurrences(entries), rehash)
        ),
    )


def _pack_entry(hashed: Column, position: Column) -> Column:
    """Pack the high 32 bits of a hash and a position into one long. Longs sort several times faster than structs."""
    return hashed.bitwiseAND(~_LOW_32_MASK).bitwiseOR(position)


def _entry_hash(entry: Column) -> Column:
    return F.shiftright(entry, 32)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(_LOW_32_MASK).cast("int")
