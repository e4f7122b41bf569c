import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from mailsift.llm import tokenizing
from mailsift.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from mailsift.llm.token_counts import find_single_token_strings, with_token_counts
from mailsift.llm.tokenizing import WordCache, load_tokenizer, tokenizer_path
from tests.llm.corpus import awkward, make_df, generate_text, assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1f\x85   　<'.aZ7é漢🙂€́",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_token_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = [*awkward(), (0, generate_text(0, 50_000))]
    rows += [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))))
        for doc_id in range(3000)
    ]
    result = with_token_counts(
        make_df(spark, rows).withColumn("n_tokens", F.lit("old")), tokenizer_path(name)
    )
    assert_same_rows(
        result,
        [
            (
                *row,
                len(reference_tokenizer.encode(row[1] or "", add_special_tokens=False)),
            )
            for row in rows
        ],
    )


def test_vocabulary_entry_unreachable_by_bpe_merges_is_not_a_single_token(
    spark, tmp_path
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert (
        with_token_counts(make_df(spark, [(1, "abc bc")]), str(tmp_path / "tiny.json"))
        .first()
        .n_tokens
        == 3
    )


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(str(tmp_path / "spanning.json"))


def test_text_splitting_is_independent_of_next_text_in_batch():
    cache = WordCache(
        load_tokenizer(tokenizer_path(COUNTING_TOKENIZER)), lambda segments: segments
    )
    segments, offsets = cache(pa.array(["", "one, two.\n\n", "next... 1."]))
    assert segments.to_pylist() == ["one", ",", " two.\n\n", "next...", " 1."]
    assert offsets.tolist() == [0, 0, 3, 5]


def test_word_cache_computes_once_and_evicts_when_full(monkeypatch):
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(map(len, segments.to_pylist()), pa.int32())

    cache = WordCache(
        load_tokenizer(tokenizer_path(COUNTING_TOKENIZER)), compute_lengths
    )
    cache(pa.array([" a bb a"]))
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 0)
    assert cache(pa.array([" bb ccc"]))[0].to_pylist() == [3, 4]
    assert cache(pa.array([" a ccc"]))[0].to_pylist() == [2, 4]
    assert cache_misses == [" a", " bb", " ccc", " a"]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_same_rows(
        with_token_counts(make_df(spark, rows), tokenizer_path(COUNTING_TOKENIZER)),
        [(*row, 0) for row in rows],
    )
