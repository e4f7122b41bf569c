import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from mailsift.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    signature,
    with_signature,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    awkward,
    apply_random_edits,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def select_min_hash_kmers(text, slots):
    """Reference implementation: per slot, yield the two lowest-hash (k-mer, occurrence) pairs' k-mers in text order."""
    tokens = [word.encode() for word in brute_force.words(text)]
    occurrences = Counter()
    occurrence_hashes = []
    kmers = [spark_hash(*tokens[i : i + 2]) for i in range(max(len(tokens) - 1, 1))]
    for kmer in kmers:
        occurrences[kmer] += 1
        occurrence_hashes.append(
            spark_hash(
                struct.pack("<q", kmer >> 32), struct.pack("<i", occurrences[kmer])
            )
            >> 32
        )
    for slot in range(slots):
        origin = slot * 2**32 // slots - 2**31
        min_indices = sorted(
            range(len(kmers)), key=lambda i: (occurrence_hashes[i] - origin) % 2**32
        )[:2]
        yield [kmers[i] for i in sorted(min_indices)]


def compute_similarities(spark, text, candidates, **signature_kwargs):
    pairs = make_df(
        spark,
        [(i, text, candidate) for i, candidate in enumerate(candidates)],
        "at int, one string, other string",
    )
    similarity = signature_similarity(
        signature(F.col("one"), **signature_kwargs),
        signature(F.col("other"), **signature_kwargs),
    )
    return [value for _, value in sorted(pairs.select("at", similarity).collect())]


def test_signatures_match_reference_implementation(spark):
    rows = [
        (text, list(select_min_hash_kmers(text, 16)))
        for _, text in [*awkward(), (0, generate_text(0, 30_000))]
    ]
    df = make_df(spark, rows, "text string, tuples array<array<long>>")
    expected = F.transform("tuples", lambda kmers: F.hash(kmers))
    assert_same_rows(
        df.select(signature(F.col("text"), slots=16) == expected), [(True,)] * len(rows)
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(0, 1000)
    candidates = [
        text,
        apply_random_edits(text, 1, 20),
        apply_random_edits(text, 1, 300),
        generate_text(1, 1000),
    ]
    identical, few_edits, many_edits, unrelated = compute_similarities(
        spark, text, candidates
    )
    assert 1 == identical > few_edits > many_edits > 0.05 > unrelated


def test_order_and_repetition_affect_similarity_of_equal_token_sets(spark):
    words = [f"w{i}" for i in range(400)]
    swapped = " ".join(words[200:] + words[:200])
    tripled = " ".join(words * 3)
    assert compute_similarities(
        spark, " ".join(words), [swapped], k=1, tuple_size=1
    ) == [1]
    similarities = compute_similarities(
        spark, " ".join(words), [swapped, tripled], k=1, slots=256
    )
    assert similarities == [
        pytest.approx(1 / 2, abs=0.15),
        pytest.approx(1 / 9, abs=0.08),
    ]


def test_character_tokens_blank_texts_and_hex_encoding(spark):
    text = generate_text(0, 200).replace(" ", "").replace("\n", "")
    assert compute_similarities(spark, text, [f"x{text}"], k=8, token="(?s).")[0] > 0.9
    assert compute_similarities(spark, None, ["", " \n", "a"]) == [1, 1, 0]
    assert (
        spark.range(1).select(signature_to_hex(F.lit([-1, 10]))).first()[0]
        == "ffffffff0000000a"
    )


@pytest.mark.parametrize("rows", [awkward(), []], ids=["awkward", "empty"])
def test_with_signature_preserves_rows_and_other_columns(spark, rows):
    docs = with_conflicting_columns(make_df(spark, rows))
    expected = docs.withColumn(
        "signature", signature_to_hex(signature(F.col("text"), slots=8))
    ).collect()
    result = with_signature(docs.withColumn("signature", F.lit("old")), slots=8)
    assert_same_rows(
        result.withColumn("signature", signature_to_hex(F.col("signature"))), expected
    )
