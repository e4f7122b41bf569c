"""Tokenisation, term extraction and stop words. Inputs are synthetic, some with deliberate edge-case characters."""

import pytest

from mailsift.operators import terms
from mailsift.operators.bounded import create_single_column_df, create_literal_df
from mailsift.operators.terms import (
    count_terms,
    drop_stop_words,
    build_stop_list,
    to_documents,
    to_documents_by_stop_list,
)
from tests.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("text", "stop_list", "expected"),
    [
        ("Cats CLASS was", [], {"cat": 1, "clas": 1, "wa": 1}),
        ("it's", [], {"it": 1, "": 1}),
        ("café über a_b 42", [], {"caf": 1, "ber": 1, "a_b": 1, "42": 1}),
        (
            "\u212aelvin \u0130stanbul no\u00a0break",
            [],
            {"elvin": 1, "stanbul": 1, "no": 1, "break": 1},
        ),
        ("this This THIS", ["this"], {"thi": 2}),
        ("The Cats", ["the", "cat"], {}),
        ("The the", ["The"], {"the": 1}),
        ("s S", ["s"], {"": 1}),
        ("s S", [""], {}),
        ("it's a", ["it's", "back\\", "a"], {"it": 1, "": 1}),
        (None, [], {}),
    ],
)
def test_extracts_terms_from_text(spark, text, stop_list, expected):
    documents = to_documents(
        create_single_column_df(spark, "contents string", [text]), stop_list
    )
    assert_rows_equal(count_terms(documents), expected.items())


def test_token_pattern_is_configurable(spark):
    documents = to_documents(
        create_single_column_df(spark, "contents string", ["Cafés über 42"]),
        pattern=r"\p{L}+",
    )
    assert collect_rows(documents) == [(["café", "über"],)]


def test_long_texts_are_not_truncated(spark):
    text = " ".join(f"w{i % 50_000}" for i in range(200_000)) + " end"
    counts = count_terms(
        to_documents(create_single_column_df(spark, "contents string", [text]))
    )
    assert counts.selectExpr("count(*)", "sum(cnt)").first() == (50_001, 200_001)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("the of", {"the", "of"}),
        ("The", {"The"}),
        ("it's.", {"it", "s", ""}),
        ("", {""}),
        ("naïve", {"na", "ve"}),
    ],
)
def test_parses_stop_words_from_line(spark, line, expected):
    assert (
        build_stop_list(create_single_column_df(spark, "line_text string", [line]))
        == expected
    )


def test_stop_list_over_inline_limit_falls_back_to_join(
    spark, messy_tables, monkeypatch, tiny_broadcasts
):
    lines = create_single_column_df(
        spark,
        "line_text string",
        ["the is this s", " ".join(f"w{i}" for i in range(40))],
    )
    mails = create_literal_df(
        spark,
        "id bigint, contents string",
        [(row[0], row[4]) for row in messy_tables["inbox_mail"]],
    )
    inline_stop_list = build_stop_list(lines)

    monkeypatch.setattr(terms, "MAX_INLINE_STOP_WORDS", 5)
    stop_table = build_stop_list(lines)
    assert not isinstance(stop_table, frozenset)
    assert_rows_equal(
        drop_stop_words(mails, stop_table),
        collect_rows(drop_stop_words(mails, inline_stop_list)),
    )
    results = [
        to_documents_by_stop_list(mails, [(), words]).select("id", "stop_list", "terms")
        for words in (inline_stop_list, stop_table)
    ]
    assert_rows_equal(results[1], collect_rows(results[0]))
