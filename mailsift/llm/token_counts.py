"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsift.llm.arrays import lengths_to_offsets, iter_slices
from mailsift.llm.columns import valid_utf8_text
from mailsift.llm.tokenizing import SharedTokenizer, load_tokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as a single token on their own.

    Vocabulary membership is not enough, since earlier merges can produce a different split, so each string is checked.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(token)) == 1
    )


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the ``tokenizers`` token count without adding special tokens. Needs no shuffle.

    A special token that appears in a text counts as one token. Null and empty texts have 0 tokens. Ids are not read,
    so null ids and duplicate rows pass through.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    shared_tokenizer = SharedTokenizer(
        docs.sparkSession,
        tokenizer,
        _make_segment_counter,
        find_single_token_strings(tokenizer),
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows in iter_slices(texts):
            counts, offsets = shared_tokenizer.memo()(texts[rows])
            totals[rows] = np.diff(lengths_to_offsets(counts.to_numpy())[offsets])
        return pa.array(totals)

    return docs.withColumn("n_tokens", count_tokens(valid_utf8_text()))


def _make_segment_counter(
    tokenizer: Tokenizer, whole: frozenset[str]
) -> Callable[[pa.Array], pa.Array]:
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize

    def count_segment_tokens(segment: str) -> int:
        parts = split_on_special_tokens(segment)
        total = len(parts) - 1
        for part in parts:
            for pre_token, _ in pre_tokenize(normalize(part)):
                total += 1 if pre_token in whole else len(tokenize(pre_token))
        return total

    return lambda segments: pa.array(
        map(count_segment_tokens, segments.to_numpy(False)), pa.int32()
    )
