import pytest
from pyspark.sql import functions as F

from mailsift.llm.language import fit_dictionaries, with_language
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

# Syllables for each synthetic test language.
LANGUAGES = {
    "north": ("sk", "or", "und", "fj", "el", "an"),
    "south": ("ci", "ón", "la", "ez", "el", "an"),
    "east": ("sz", "cz", "ny", "ko", "el", "an"),
}
SCHEMA = "doc_id long, text string, lang string"


def texts(seeds, n_words):
    return [
        (seed, generate_text(seed, n_words, syllables=syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "unlabelled words", None),
    ]
    return fit_dictionaries(make_df(spark, texts(range(40), 60) + invalid_rows, SCHEMA))


def test_detects_language_of_held_out_texts(spark, dictionaries):
    rows = texts(range(100, 130), 40) + [
        (None, text.upper(), lang) for _, text, lang in texts([7, 7], 40)
    ]
    assert list(dictionaries) == ["north", "east", "south"]
    result = with_language(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)).withColumn(
            "score", F.lit("old")
        ),
        dictionaries,
    )
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        *CONFLICTING_COLUMNS,
        "score",
        "closest",
        "margin",
        "language",
    ]
    assert_same_rows(
        result.selectExpr("lang", "language", "score BETWEEN 0.5 AND 1"),
        [(row[2], row[2], True) for row in rows],
    )


def test_detection_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    north_text, south_text = (
        generate_text(500, 20_000, syllables=LANGUAGES[lang])
        for lang in ("north", "south")
    )
    rows = [
        (1, north_text[:10_000] + south_text),
        (2, "Ελληνικά, που κανένα λεξικό δεν ξέρει"),
    ]
    mixed_row, unknown_row = sorted(
        with_language(make_df(spark, rows), dictionaries).collect()
    )
    assert mixed_row.language == "south"
    assert (
        unknown_row.language == "und"
        and unknown_row.closest in LANGUAGES
        and unknown_row.score < 0.5
    )


def test_closest_language_is_undetermined_only_for_texts_without_letters(
    spark, dictionaries
):
    for candidate_dictionaries in (dictionaries, {"north": dictionaries["north"]}):
        result = with_language(
            make_df(spark, enumerate(EDGE_CASE_TEXTS)), candidate_dictionaries
        ).selectExpr("text", "closest = 'und'")
        assert_same_rows(
            result,
            [(text, not any(map(str.isalpha, text or ""))) for text in EDGE_CASE_TEXTS],
        )


def test_dictionaries_are_bounded_and_independent_of_row_order_and_duplicates(spark):
    rows = texts(range(40), 60)
    small_dictionaries = fit_dictionaries(
        make_df(spark, rows, SCHEMA), passages=5, passage_chars=20
    )
    assert (
        max(len(content.decode()) for content in small_dictionaries.values()) <= 5 * 21
    )
    assert small_dictionaries == fit_dictionaries(
        make_df(spark, rows[::-1] * 2, SCHEMA), passages=5, passage_chars=20
    )


def test_empty_tables(spark, dictionaries):
    assert fit_dictionaries(make_df(spark, [], SCHEMA)) == {}
    assert with_language(make_df(spark, []), dictionaries).collect() == []
    assert_same_rows(
        with_language(make_df(spark, [(1, "words")]), {}),
        [(1, "words", "und", 0, 0, "und")],
    )
