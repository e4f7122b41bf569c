"""Vocabulary jobs: lexicon building, lexicon-based vectorisation and term ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.folds import split_train_test
from mailsift.operators.joins import join_lookup
from mailsift.operators.lexicon import (
    coverage_by_fold,
    lexicon_entries,
    lexicon_of,
    to_lexicon_vectors,
)
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.sketches import estimate_vocabulary_size, frequent_terms
from mailsift.operators.term_ranking import top_terms_by_class_ratio
from mailsift.operators.validation import ALL_FOLDS
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData
from mailsift.sources.versions import publish


def build_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Save every distinct term in the training set with its feature index and frequencies."""
    lexicon = lexicon_of(MailData(spark, data_dir, stop_file).training(test_fold))
    return publish(lexicon, f"{resolve_output_dir(spark, output)}/lexicon")


def lexicon_vectors(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Index each email's term counts by position in the curated word list, dropping out-of-vocabulary terms.

    Terms must match exactly, and a duplicate word uses its first position.
    """
    data = MailData(spark, data_dir, stop_file)
    lexicon = (
        data.table("word_list")
        .groupBy(F.col("word").alias("term"))
        .agg(F.min("entry_no").alias("feature"))
    )
    entries = lexicon_entries(data.documents().select("file_path", "terms"), lexicon)
    return entries.filter("feature IS NOT NULL").select("file_path", "feature", "value")


def labelled_lexicon_features(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Build a labelled sparse vector for every email using the training set's lexicon."""
    documents = materialize(MailData(spark, data_dir, stop_file).documents())
    lexicon = lexicon_of(split_train_test(documents, test_fold)[0])
    vectors = to_lexicon_vectors(documents.drop("fold"), lexicon)
    vectors_with_size = join_lookup(vectors, lexicon.selectExpr("count(*) AS size"), [])
    return vectors_with_size.select("file_path", "label", "size", "features", "counts")


def lexicon_coverage(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Report each fold's out-of-vocabulary counts against the other folds, including emails with no known terms."""
    return coverage_by_fold(
        MailData(spark, data_dir, stop_file).documents(), "file_path"
    )


def top_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 100,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return the terms most indicative of spam and of ham."""
    weights = NaiveBayes.train(
        MailData(spark, data_dir, stop_file).documents()
    ).weights()
    return top_terms_by_class_ratio(weights, limit).selectExpr(
        "side",
        "rank",
        "feature AS term",
        "spam AS spam_count",
        "ham AS ham_count",
        "weight",
    )


def approx_lexicon_size(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Estimate the distinct term count per fold and overall, to choose a hash width without building a lexicon."""
    estimates = estimate_vocabulary_size(
        MailData(spark, data_dir, stop_file).documents()
    )
    empty_corpus = create_literal_df(
        spark, "fold string, occurrences bigint, estimate bigint", [(None, 0, 0)]
    )
    return (
        estimates.unionByName(empty_corpus)
        .groupBy("fold")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("sum(estimate) AS estimate"),
        )
        .selectExpr(
            "IF(fold IS NULL, 'corpus', 'fold') AS scope",
            f"coalesce(fold, '{ALL_FOLDS}') AS fold",
            "occurrences",
            "estimate",
        )
    )


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.001,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Find stop word candidates: terms that account for at least ``share`` of all occurrences."""
    return frequent_terms(
        MailData(spark, data_dir, stop_file=None).documents(), share, tolerance
    )
