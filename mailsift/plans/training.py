"""Jobs that train, save, update and apply naive Bayes models on the labelled corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.adaptation import grow_on_errors
from mailsift.operators.counts import unpivot_by_label
from mailsift.operators.joins import join_lookup
from mailsift.operators.lexicon import score_with_lexicon
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.personal import score_by_owner
from mailsift.operators.term_ranking import top_terms_by_contribution
from mailsift.operators.validation import train_and_score
from mailsift.operators.vectors import WIDTHS, hashed, signed, to_vectors
from mailsift.session import resolve_output_dir
from mailsift.sources.corpus_store import CorpusStore
from mailsift.sources.models import ModelSettings, train_and_save
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData


def nb_train(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Train and save a hashed-feature model for each hash width, and return the model parameters."""
    data = MailData(spark, data_dir, stop_file)
    path = f"{resolve_output_dir(spark, output)}/model"
    model = train_and_save(
        data.training(test_fold),
        path,
        ModelSettings(data.stop_list, hashed(mode, *widths)),
    )
    return model.parameters().drop("signed")


def nb_train_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Train and save an exact-term model with one weight per class and term, and return its parameters."""
    data = MailData(spark, data_dir, stop_file)
    path = f"{resolve_output_dir(spark, output)}/model"
    model = train_and_save(
        data.training(test_fold), path, ModelSettings(data.stop_list)
    )
    return model.parameters().withColumnRenamed("feature", "term")


def nb_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    width: int = 3000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return each test email's prediction and margin from a hashed-feature model trained on the other folds."""
    predictions = train_and_score(
        *MailData(spark, data_dir, stop_file).split(test_fold),
        hashings=hashed(mode, width),
    )
    return predictions.select("file_path", "label", "margin", "prediction")


def train_and_test(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    lexicon: bool = True,
    widths: Sequence[int] = (1000,),
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Classify the test fold using exact terms, hashed features at each of the given widths, or both."""
    training, test = MailData(spark, data_dir, stop_file).split(test_fold)
    predictions = train_and_score(
        training, test, lexicon, hashed(mode, *widths) if widths else ()
    )
    return predictions.select("config", "file_path", "label", "margin", "prediction")


def supplied_lexicon_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Classify the test fold using only the curated word list, and count the matching occurrences per email."""
    data = MailData(spark, data_dir, stop_file)
    predictions = score_with_lexicon(
        *data.split(test_fold), data.table("word_list").selectExpr("word AS term")
    )
    return predictions.select("file_path", "label", "matched", "margin", "prediction")


def mailbox_models(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Classify the test fold with per-mailbox exact-term models, falling back to the shared model.

    A mailbox gets its own model if its training data contains both spam and ham.
    """
    training, test = MailData(spark, data_dir, stop_file).split(test_fold, "mailbox_id")
    predictions = score_by_owner(training, test, "mailbox_id")
    return predictions.select(
        "file_path", "mailbox_id", "label", "model", "margin", "prediction"
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    terms_per_mail: int = 3,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return the top contributing terms for each prediction of the exact-term model on the test fold."""
    training, test = MailData(spark, data_dir, stop_file).split(test_fold)
    explanations = top_terms_by_contribution(
        NaiveBayes.train(training), test, "file_path", terms_per_mail
    )
    return explanations.select(
        "file_path", "rank", "term", "contribution", "label", "prediction"
    )


def update_model(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update a saved exact-term model from changed files, retracting their previous text and label.

    Returns the updated counts and their ``delta`` from the counts of the original corpus.
    """
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    store = CorpusStore(spark, f"{output_dir}/corpus_store")
    settings = ModelSettings(data.stop_list)
    store.create(data.texts("mail_files"), data.size("mail_files"))
    store.refresh_model(f"{output_dir}/model", settings)
    store.apply(data.table("file_changes"))
    model = store.refresh_model(f"{output_dir}/model", settings)

    before = unpivot_by_label(model.read(0))
    after = unpivot_by_label(model.read())
    doc_counts = after.filter("feature IS NULL").selectExpr(
        "label", "feature_sum AS n_docs"
    )
    return (
        join_lookup(
            after.filter("feature IS NOT NULL AND feature_sum > 0"),
            doc_counts,
            ["label"],
        )
        .join(
            before.withColumnRenamed("feature_sum", "earlier"),
            ["label", "feature"],
            "left",
        )
        .selectExpr(
            "label",
            "feature AS term",
            "feature_sum",
            "feature_sum - zeroifnull(earlier) AS delta",
            "n_docs",
        )
    )


def train_on_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    first_fold: str = "set2",
    max_passes: int = 10,
    width: int = 3000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Train on one fold, iteratively add misclassified emails to the training set, and evaluate each pass."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).documents(), signed(width)
    )
    return grow_on_errors(vectors, first_fold, test_fold, max_passes, "file_path")
