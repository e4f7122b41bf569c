from pyspark.sql import functions as F

from mailsift.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    awkward,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)


def test_edge_cases_match_brute_force(spark, tiny_broadcasts):
    assert_same_rows(
        drop_duplicate_lines(make_df(spark, awkward())), deduplicate_lines(awkward())
    )


def test_dedup_keys_lowercase_only_ascii_and_require_ten_code_points(spark):
    first_text = "Ten chars!\nnine char\nÉCOLE NORMALE\néééééééé\nTen chars!"
    second_text = " \x0bTEN CHARS!\r\nnine char\nécole normale\néééééééé\nÉcole normale"
    expected = [(1, first_text, 5, 0), (2, "nine char\nécole normale\néééééééé", 5, 2)]
    assert_same_rows(
        drop_duplicate_lines(make_df(spark, [(2, second_text), (1, first_text)])),
        expected,
    )


def test_keep_bitmaps_encode_runs_of_retained_lines(spark):
    rows = [
        (1, "a shared line"),
        (2, "a\nb\na shared line\na shared line\nc"),
        (3, "a shared line"),
    ]
    bitmaps = build_keep_bitmaps(make_df(spark, rows))
    assert {
        row.rank: [tuple(run) for run in row.keep] for row in bitmaps.collect()
    } == {2: [(0, 2), (4, 1)], 3: []}


def test_handles_hot_key_and_very_long_document(spark, tiny_broadcasts):
    long_text = generate_text(0, 150_000, line_words=3)
    rows = [
        (doc_id, f"own line number {doc_id}\nall rights reserved")
        for doc_id in range(2000)
    ]
    rows += [(5000, "\n".join(long_text.split("\n")[::2])), (5001, long_text)]
    assert_same_rows(
        drop_duplicate_lines(make_df(spark, rows)), deduplicate_lines(rows)
    )


def test_empty_table_and_conflicting_columns(spark):
    assert drop_duplicate_lines(make_df(spark, [])).collect() == []
    docs = with_conflicting_columns(
        make_df(spark, [(1, "a shared line"), (2, "a shared line")])
    ).withColumn("n_lines", F.lit("old"))
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        drop_duplicate_lines(docs),
        [
            (1, "a shared line", *passthrough_values, 1, 0),
            (2, "", *passthrough_values, 1, 1),
        ],
    )
