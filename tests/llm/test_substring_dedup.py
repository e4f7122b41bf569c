import random

import pytest
from pyspark.sql import functions as F

from mailsift.llm.substring_dedup import SubstringDedupConfig, drop_duplicate_substrings
from tests.llm.brute_force import deduplicate_substrings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    awkward,
    apply_random_edits,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, config):
    result = drop_duplicate_substrings(make_df(spark, rows), config).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans], row.kept) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_substrings(rows, config.width), key=repr
    )


def test_edge_cases_and_very_long_documents(spark):
    long_text = generate_text("long", 40_000)
    assert_matches_brute_force(
        spark,
        [*awkward(), (901, long_text), (900, apply_random_edits(long_text, 0, 400))],
        SubstringDedupConfig(),
    )


def test_hot_anchors_small_shards_and_disk_spill(spark, tiny_broadcasts):
    config = SubstringDedupConfig(
        shard_bytes=100_000, memory_bytes=2**21, hot_docs=8, chunk_bytes=10_000
    )
    assert_matches_brute_force(spark, awkward(), config)


@pytest.mark.parametrize("width", [1, 12])
def test_random_texts_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(
        spark,
        rows,
        SubstringDedupConfig(width, shard_bytes=3000, hot_docs=10, chunk_bytes=500),
    )


def test_windows_are_fifty_bytes_and_do_not_cross_document_boundaries(spark):
    text = "".join(chr(48 + i) for i in range(70))
    rows = [(1, text[:30]), (2, text[30:]), (3, text)]
    rows += [(4, f"{text[:49]}!"), (5, f"é{text[:50]}é"), (6, f"{text[:50]}è")]
    docs = with_conflicting_columns(make_df(spark, rows)).withColumn(
        "kept", F.lit("old")
    )
    result = drop_duplicate_substrings(docs)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "kept", "spans"]
    unchanged_rows = [(doc_id, doc_text.encode()) for doc_id, doc_text in rows[:4]]
    assert_same_rows(
        result.select("doc_id", "kept"),
        [*unchanged_rows, (5, "éé".encode()), (6, b"\xa8")],
    )


def test_empty_table(spark):
    assert drop_duplicate_substrings(make_df(spark, [])).collect() == []
