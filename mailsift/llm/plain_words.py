"""Vectorised byte-pair encoding (BPE) of plain words.

A tokenizer spends most of its per-word time on normalisation and pre-tokenisation. A plain word (a space followed by
Latin letters) can skip both: it is a single pre-token, and the symbols for each letter are precomputed.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailsift.llm.arrays import lengths_to_offsets, concat_ranges

# Longer words fall back to the tokenizer, since each merge takes a pass over the word.
MAX_LETTERS = 40

_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_NO_MERGE = 2**31 - 1


class PlainWordEncoder:
    """Fast path that encodes plain words to the same ids as ``tokenizer``.

    Accepts no words if the tokenizer preserves whitespace or gives different ids on a sample from its vocabulary.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._pattern = None
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            return
        vocabulary = model["vocab"]
        merges = model["merges"]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        letters = self._learn_letters(
            tokenizer, vocabulary, model["end_of_word_suffix"] or ""
        )
        if letters and self._pairs.is_unique:
            self._pattern = f"^[ \n][{letters}]{{1,{MAX_LETTERS}}}$"
            samples = [f" {letter * 3}" for letter in letters] + [
                f"\n{''.join(pair) * 2}" for pair in merges[::50]
            ]
            samples = pa.array(samples).filter(self.accepts(pa.array(samples)))
            expected = tokenizer.encode_batch_fast(
                samples.to_pylist(), add_special_tokens=False
            )
            if self.encode(samples).to_pylist() != [
                encoding.ids for encoding in expected
            ]:
                self._pattern = None

    def accepts(self, segments: pa.Array) -> np.ndarray:
        if self._pattern is None:
            return np.zeros(len(segments), bool)
        return pc.match_substring_regex(segments, self._pattern).to_numpy(False)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode a non-empty array of accepted words. Each pass applies every word's lowest-rank merge, if any."""
        symbols, lengths = self._spell(words)
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NO_MERGE)
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        word_indices, finished = np.arange(len(words)), []
        while len(word_indices):
            starts = lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished.append(
                (word_indices[~has_merge], lengths[~has_merge], symbols[~keep_mask])
            )

            best_merges = best_merges[has_merge]
            starts = starts[has_merge]
            word_indices = word_indices[has_merge]
            lengths = lengths[has_merge] - 1
            merge_pos = best_merges & 0xFFFFFFFF
            symbols[merge_pos], ranks[merge_pos], keep_mask[merge_pos + 1] = (
                self._merged[best_merges >> 32],
                _NO_MERGE,
                False,
            )
            pos_with_prev = merge_pos[merge_pos > starts]
            pos_with_next = merge_pos[merge_pos + 1 < starts + lengths]
            left_pos = np.concatenate([pos_with_prev - 1, pos_with_next])
            right_pos = np.concatenate([pos_with_prev, pos_with_next + 2])
            ranks[left_pos] = self._ranks(symbols[left_pos], symbols[right_pos])
            symbols = symbols.compress(keep_mask)
            ranks = ranks.compress(keep_mask)

        word_indices, lengths, ids = map(np.concatenate, zip(*finished))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids.astype(np.uint32)
        ).take(np.argsort(word_indices))

    def _learn_letters(
        self, tokenizer: Tokenizer, vocabulary: dict[str, int], suffix: str
    ) -> str:
        """Build symbol lookup tables for letters that pre-tokenise the same alone and in a word; return the letters."""
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )

        def pre_tokenize(text: str) -> list[str]:
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalize(text)
                )
            ]

        symbols_by_code_point = [""] * (ord(_LETTERS[-1]) + 1)
        for letter in _LETTERS:
            symbols = "".join(pre_tokenize(letter))
            in_vocabulary = all(
                symbol in vocabulary and symbol + suffix in vocabulary
                for symbol in symbols
            )
            if in_vocabulary and pre_tokenize(f" {letter}a{letter}{letter}") == [
                f"{symbols}a{symbols}{symbols}"
            ]:
                symbols_by_code_point[ord(letter)] = symbols
        self._sizes = np.array(list(map(len, symbols_by_code_point)))
        self._inner = np.array(
            [vocabulary[symbol] for symbol in "".join(symbols_by_code_point)], np.int32
        )
        self._final = np.array(
            [vocabulary[symbol + suffix] for symbol in "".join(symbols_by_code_point)],
            np.int32,
        )
        return "".join(
            letter for letter in _LETTERS if symbols_by_code_point[ord(letter)]
        )

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbol ids of all words before merging, and the number of symbols per word."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-16-le"), "<u2"
        )
        symbol_counts = self._sizes[code_points]
        lookup_indices = concat_ranges(
            lengths_to_offsets(self._sizes)[code_points], symbol_counts
        )
        word_offsets = lengths_to_offsets(symbol_counts)[
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ]
        symbols = self._inner[lookup_indices]
        symbols[word_offsets[1:] - 1] = self._final[
            lookup_indices[word_offsets[1:] - 1]
        ]
        return symbols, np.diff(word_offsets)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (
            self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
            & _NO_MERGE
        )
