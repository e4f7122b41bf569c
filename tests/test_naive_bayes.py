"""Tests for Naive Bayes training and scoring on synthetic emails."""

import math

import pytest

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.folds import split_train_test
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.validation import score_out_of_fold, train_and_score
from mailsift.operators.vectors import signed, to_examples, to_vectors
from mailsift.sources.models import ModelSettings, load_model, train_and_save
from mailsift.sources.tables import MailData
from tests.compare import assert_rows_equal, collect_rows

parametrize_feature_types = pytest.mark.parametrize(
    "hashings", [None, signed(8)], ids=["exact", "hashed"]
)


def make_documents_df(spark, *labelled_texts):
    rows = [(i, label, text.split()) for i, (label, text) in enumerate(labelled_texts)]
    return create_literal_df(spark, "id int, label int, terms array<string>", rows)


def select_predictions(scored_df):
    return scored_df.select("id", "margin", "prediction")


def test_out_of_vocabulary_terms_fall_back_to_priors(spark):
    model = NaiveBayes.train(
        make_documents_df(spark, (1, "win"), (1, "cash"), (0, "paper"))
    )
    assert_rows_equal(
        select_predictions(model.score(make_documents_df(spark, (0, "zeugma")))),
        [(0, math.log(3 / 2), 1)],
    )


def test_zero_vector_from_signed_hash_collision_falls_back_to_priors(spark):
    vectors_df = to_vectors(
        make_documents_df(spark, (1, "win cash"), (0, "paper"), (0, "now")), signed(8)
    )
    assert_rows_equal(
        select_predictions(
            NaiveBayes.train(vectors_df).score(vectors_df.filter("id = 0"))
        ),
        [(0, math.log(2 / 3), 0)],
    )


@parametrize_feature_types
def test_predicts_ham_on_tie(spark, hashings):
    model = NaiveBayes.train(
        to_examples(make_documents_df(spark, (1, "win"), (0, "paper")), hashings)
    )
    tied_df = to_examples(make_documents_df(spark, (1, "win paper")), hashings)
    assert collect_rows(select_predictions(model.score(tied_df))) == [(0, 0.0, 0)]


@parametrize_feature_types
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_training_label_with_null_margin(
    spark, hashings, label
):
    examples_df = to_examples(make_documents_df(spark, (label, "win")), hashings)
    assert collect_rows(
        select_predictions(NaiveBayes.train(examples_df).score(examples_df))
    ) == [(0, None, label)]


@parametrize_feature_types
def test_empty_training_set_produces_no_predictions(spark, hashings):
    examples_df = to_examples(make_documents_df(spark, (1, "win")), hashings)
    model = NaiveBayes.train(examples_df.limit(0))
    assert collect_rows(select_predictions(model.score(examples_df))) == []
    assert collect_rows(
        select_predictions(model.score(examples_df, keep_unscored=True))
    ) == [(0, None, None)]


@pytest.mark.parametrize(
    "hashings", [None, signed(8, 11), signed(64)], ids=["exact", "in_packs", "too_wide"]
)
def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, messy_data, request, hashings
):
    examples_df = to_examples(MailData(spark, messy_data).documents(), hashings)
    columns = ("file_path", "margin", "prediction")
    expected = collect_rows(score_out_of_fold(examples_df).select(*columns))
    request.getfixturevalue("tiny_broadcasts")
    assert_rows_equal(score_out_of_fold(examples_df).select(*columns), expected)


@parametrize_feature_types
def test_subtracting_fold_counts_matches_retraining(spark, messy_data, hashings):
    examples_df = to_examples(MailData(spark, messy_data).documents(), hashings)
    train_df, test_df = split_train_test(examples_df, "set2")
    expected = collect_rows(
        NaiveBayes.train(train_df).score(test_df).select("file_path", "margin")
    )
    assert_rows_equal(
        score_out_of_fold(examples_df)
        .filter("fold = 'set2'")
        .select("file_path", "margin"),
        expected,
    )


def test_saved_model_preserves_hash_widths_and_scores_unlabelled_data(spark, tmp_path):
    documents_df = make_documents_df(spark, (1, "win now"), (0, "paper due"))
    vectors_df = to_vectors(documents_df, signed(8, 100))
    train_and_save(documents_df, str(tmp_path), ModelSettings((), signed(8, 100)))
    loaded_model = load_model(spark, str(tmp_path))
    assert sorted(loaded_model.hashings) == signed(8, 100)
    assert_rows_equal(
        loaded_model.score(vectors_df.drop("label")),
        collect_rows(NaiveBayes.train(vectors_df).score(vectors_df).drop("label")),
    )


def test_rejects_invalid_settings(spark):
    documents_df = make_documents_df(spark, (1, "win"))
    with pytest.raises(ValueError, match="smoothing must be positive"):
        NaiveBayes.train(documents_df, smoothing=0)
    with pytest.raises(ValueError, match="lexicon features, hashed features or both"):
        train_and_score(documents_df, documents_df)
