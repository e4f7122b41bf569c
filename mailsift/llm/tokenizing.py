"""Exact tokenisation with a cache, so that each distinct word is processed once.

A tokenizer never merges across pre-token boundaries, and the whitespace before a word is such a boundary. For most
tokenizers, so is a word's trailing full stop or comma. Splitting there gives segments, mostly single words, with a
cache hit rate of about 90%.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailsift.llm.arrays import pack, unpack

MEMO_BYTES = 64 * 2**20

# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's  one of the 12 345 tests,\n\nand\tthat  is ... all \r\n of it. "


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory given by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled. Raise ValueError if tokens span words."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    segments, _ = _split_texts(pa.array([_PROBE_TEXT]), _word_leads(tokenizer))
    segmented_ids = [
        token_id for segment in segments.to_pylist() for token_id in encode(segment)
    ]
    special_tokens_supported = all(
        not (token.lstrip or token.rstrip or token.single_word)
        and len(token.content.split(" ")) == 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.pre_tokenizer is None
        or not special_tokens_supported
        or segmented_ids != encode(_PROBE_TEXT)
    ):
        raise ValueError(f"{path} does not tokenise word by word")
    return tokenizer


class WordCache:
    """Caches ``compute`` results per text segment. Above ``MEMO_BYTES``, all but the current batch is evicted."""

    def __init__(self, tokenizer: Tokenizer, compute: Callable[[pa.Array], pa.Array]):
        self._word_leads = _word_leads(tokenizer)
        self._marks = _detect_split_punctuation(tokenizer)
        self._compute = compute
        self._known = pa.array([], pa.string())
        self._results = compute(self._known)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each segment and each text's offset into the segments."""
        segments, offsets = _split_texts(texts, self._word_leads, self._marks)
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary

        # Build the hash table on the small side (distinct segments) and probe it with the large side (cached keys).
        match_indices = (
            pc.index_in(self._known, distinct).fill_null(len(distinct)).to_numpy()
        )
        cache_indices = np.full(len(distinct) + 1, -1)
        cache_indices[match_indices] = np.arange(len(match_indices))
        cache_indices = cache_indices[:-1]
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        results = self._results.take(cache_indices)
        if self._known.nbytes + self._results.nbytes > MEMO_BYTES:
            self._known, self._results = distinct, results
        return results.take(encoded.indices), offsets


class SharedTokenizer:
    """A broadcast tokenizer with one :class:`WordCache` per Python worker, reused across tasks.

    ``prepare(tokenizer, *tables)`` runs once in each worker and returns the cache's ``compute`` function. The broadcast
    size is bounded by the vocabulary size.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer: Tokenizer,
        prepare: Callable,
        *tables: object,
    ):
        self._prepare = prepare
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str(), "tables": tables}
        )

    def memo(self) -> WordCache:
        worker_state = self._shared.value
        if "memo" not in worker_state:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            worker_state["memo"] = WordCache(
                tokenizer, self._prepare(tokenizer, *worker_state["tables"])
            )
        return worker_state["memo"]


def _word_leads(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that are guaranteed to start a word.

    The first byte of a special token is excluded, because whitespace before it is tokenised as if it ended the text.
    """
    is_word_start = np.arange(256) > 0x20
    is_word_start[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_word_start[
        [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
    ] = False
    return is_word_start


def _detect_split_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return which of ``.`` and ``,`` start a new pre-token after a letter."""
    special_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )

    def pre_tokenize(*texts: str) -> list[str]:
        return [
            pre_token
            for text in texts
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                normalize(text)
            )
        ]

    marks = (mark for mark in ".," if mark not in special_token_chars)
    return bytes(
        ord(mark)
        for mark in marks
        if pre_tokenize(f" word{mark}") == pre_tokenize(" word", mark)
    )


def _split_texts(
    texts: pa.Array, is_word_start: np.ndarray, marks: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = unpack(texts)
    prev_bytes = data[:-1]
    space_positions = np.flatnonzero(
        (prev_bytes == 0x20) | ((prev_bytes >= 0x09) & (prev_bytes <= 0x0D))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = is_word_start[data[space_positions + 1]]
    # Never split at a text's trailing whitespace, regardless of how the next text begins.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    for mark in marks:
        mark_positions = np.flatnonzero((data[1:] == mark) & is_boundary[2:]) + 1
        is_boundary[mark_positions] |= _IS_LETTER[data[mark_positions - 1]]
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
