"""Build and compare shingle sets as sorted arrays. This is the executor-side part of the Jaccard join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailsift.llm.arrays import changes, lengths_to_offsets, mix64
from mailsift.llm.chunks import DuplicateHashStats
from mailsift.llm.columns import ROW_KEY

# A token packs a shingle's log frequency (high 8 bits) and hash (low 56 bits), so the rarest shingles sort first.
HASH_BITS = 56
STEPS_PER_DOUBLING = 7
SUFFIX_DEPTH = 2

ORDERED_SET_SCHEMA = "rank long, version long, n_rows long, size long, digest binary, tokens binary, prefix array<long>"


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. Text under ``n_words`` words has one shingle, or none if blank."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split_texts.flatten()).to_numpy() > 0
    words = split_texts.flatten().filter(is_word).dictionary_encode()
    text_indices = split_texts.value_parent_indices().to_numpy()[is_word]
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad each text so that shingles do not cross into the next one.
    padding = n_words - 1
    lengths = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(lengths + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(text_indices)) + padding * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(n_words):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    shingles >>= np.uint64(64 - HASH_BITS)

    counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [values[changes(values)] for values in sorted_shingles]


def list_shingles(n_words: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate(shingle_sets(chunk["text"].combine_chunks(), n_words))
    return mix64(hashes), np.zeros(len(hashes), np.uint32)


def order_sets(
    n_words: int,
    percent: int,
    chunk: pa.Table,
    look_up: Callable[[np.ndarray], DuplicateHashStats],
) -> pa.Table:
    """Return frequency-ordered shingle sets as ``ORDERED_SET_SCHEMA`` rows. Equal sets have equal digests.

    ``tokens`` and ``prefix`` omit shingles unique to one document, which sort first and can never match. Both are null
    if such shingles fill the whole prefix, or if the set duplicates an earlier one in the chunk.
    """
    sets = shingle_sets(chunk["text"].combine_chunks(), n_words)
    hashes = np.concatenate(sets)
    sizes = [len(shingles) for shingles in sets]
    log_frequency = (
        np.log2(look_up(mix64(hashes)).counts) * STEPS_PER_DOUBLING
    ).astype(np.uint64)
    is_shared = log_frequency > 0
    shared_tokens = (log_frequency << np.uint64(HASH_BITS) | hashes)[is_shared]

    digests = []
    tokens = []
    prefixes = []
    seen_digests = set()
    for shingles, doc_tokens in zip(
        sets,
        np.split(
            shared_tokens,
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)[1:-1]],
        ),
        strict=True,
    ):
        digest = xxhash.xxh3_128_digest(shingles)
        prefix_size = prefix_length(len(doc_tokens), len(shingles), percent)
        is_candidate = (
            len(shingles) > 0 and prefix_size > 0 and digest not in seen_digests
        )
        if is_candidate:
            doc_tokens.sort()
            seen_digests.add(digest)
        digests.append(digest)
        tokens.append(doc_tokens.tobytes() if is_candidate else None)
        prefixes.append(
            doc_tokens[:prefix_size].view(np.int64) if is_candidate else None
        )
    return pa.table(
        {
            **{name: chunk[name] for name in (*ROW_KEY, "n_rows")},
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def prefix_length(n_tokens: int, set_size: int, percent: int) -> int:
    """Return how many of a set's last ``n_tokens`` tokens are in its prefix.

    The tokens after the prefix are too few to meet the similarity threshold on their own.
    """
    return n_tokens + 1 + (-set_size * percent) // 100


def meets_jaccard_threshold(
    left: np.ndarray, left_size: int, right: np.ndarray, right_size: int, percent: int
) -> bool:
    """Return whether two sets have a Jaccard similarity of at least ``percent`` percent.

    Counts the overlap up to whichever prefix ends first, then applies the suffix filter before counting the rest.
    """
    required_overlap = -(-percent * (left_size + right_size) // (100 + percent))
    sides = (left, left_size), (right, right_size)
    boundary_token = min(
        tokens[prefix_length(len(tokens), size, percent) - 1] for tokens, size in sides
    )
    left_split = left.searchsorted(boundary_token, "right")
    right_split = right.searchsorted(boundary_token, "right")
    required_overlap -= _count_overlap(left[:left_split], right[:right_split])
    left = left[left_split:]
    right = right[right_split:]
    return (
        hamming_lower_bound(left, right)
        <= len(left) + len(right) - 2 * required_overlap
        and _count_overlap(left, right) >= required_overlap
    )


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the size of two sorted arrays' symmetric difference.

    This is the suffix filter, which recursively splits both arrays at a pivot token.
    """
    if depth == 0 or len(left) == 0 or len(right) == 0:
        return abs(len(left) - len(right))
    middle = len(right) // 2
    low = left.searchsorted(right[middle])
    high = left.searchsorted(right[middle], "right")
    bound_below_pivot = hamming_lower_bound(left[:low], right[:middle], depth - 1)
    return (
        bound_below_pivot
        + int(low == high)
        + hamming_lower_bound(left[high:], right[middle + 1 :], depth - 1)
    )


def _count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]))
    return np.count_nonzero(merged[1:] == merged[:-1])
