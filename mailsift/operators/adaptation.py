"""Incremental training on user reports, unlabelled mail and misclassified messages.

All three methods add to a table of feature counts, so mail that is permanently in the training set is never recounted.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.counts import cumulative_counts, merge_counts, count_features
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.vectors import HASHING_COLUMNS
from mailsift.session import materialize

_TRAINING_HISTORY_SCHEMA = "round int, training_docs bigint, added bigint, tp bigint, fp bigint, fn bigint, tn bigint"


def train_nightly_models(
    corpus: DataFrame, messages: DataFrame, reports: DataFrame
) -> NaiveBayes:
    """Train a model for each ``day`` in ``messages``, on the corpus vectors and the messages labelled before that day.

    A message takes the label of its earliest report, and enters the training set once it has been both received and
    reported.
    """
    earliest_reports = (
        reports.filter("is_spam IS NOT NULL")
        .groupBy("message_id")
        .agg(F.expr("min(struct(reported_at, report_id, is_spam)) AS report"))
    )
    labelled = messages.join(earliest_reports.hint("merge"), "message_id").withColumns(
        {
            "label": F.expr("int(report.is_spam)"),
            "day": F.expr("greatest(day, date(report.reported_at))"),
        }
    )
    counts = count_features(labelled, "day").unionByName(
        count_features(corpus), allowMissingColumns=True
    )
    days = messages.select(*HASHING_COLUMNS, "day").distinct()
    return NaiveBayes.from_counts(materialize(cumulative_counts(counts, "day", days)))


def self_train(labelled: DataFrame, unlabelled: DataFrame, n_passes: int) -> NaiveBayes:
    """Fit a model on the labelled vectors, then run ``n_passes`` of expectation-maximisation on the unlabelled ones.

    Each pass uses the previous model's spam probabilities as soft labels for the unlabelled vectors.
    """
    labelled_counts = materialize(count_features(labelled))
    if labelled_counts.filter("feature IS NULL AND spam > 0 AND ham > 0").isEmpty():
        raise ValueError("self-training needs a corpus with both spam and ham")
    model = NaiveBayes.from_counts(labelled_counts)
    unlabelled = materialize(unlabelled)
    for _ in range(n_passes):
        soft_labelled = _score_vectors(model, unlabelled).withColumn(
            "label", F.expr("1 / (1 + exp(-margin))")
        )
        model = NaiveBayes.from_counts(
            materialize(merge_counts(labelled_counts, count_features(soft_labelled)))
        )
    return model


def grow_on_errors(
    vectors: DataFrame, first_fold: Any, test_fold: Any, max_passes: int, id_col: str
) -> DataFrame:
    """Train on one fold, then add misclassified vectors from the other training folds until a pass adds none.

    Returns one row per pass with its training set size, the number of vectors ``added`` after it, and its confusion
    matrix on the test fold. ``id_col`` identifies a vector. Each pass materializes only its misclassified rows: those
    in the test fold give the test metrics, and the rest are added to the next training set.
    """
    fold_flags = {
        "in_first": F.col("fold") == F.lit(first_fold),
        "in_test": F.col("fold") == F.lit(test_fold),
    }
    vectors = materialize(vectors.withColumns(fold_flags))
    test_count_exprs = (
        "count_if(in_test AND label = 1)",
        "count_if(in_test AND label = 0)",
    )
    n_training_docs, n_test_spam, n_test_ham = vectors.selectExpr(
        "count_if(in_first)", *test_count_exprs
    ).first()
    if n_training_docs == 0:
        return create_literal_df(
            vectors.sparkSession, _TRAINING_HISTORY_SCHEMA, [(1, 0, 0, 0, 0, 0, 0)]
        )

    counts = count_features(vectors.filter("in_first"))
    added_ids = vectors.select(id_col).limit(0)
    history = []
    for pass_number in range(1, max_passes + 1):
        counts = materialize(counts)
        scored = _score_vectors(
            NaiveBayes.from_counts(counts), vectors.filter("in_test OR NOT in_first")
        )
        misclassified = materialize(
            scored.filter("prediction != label").join(
                added_ids.hint("merge"), id_col, "left_anti"
            )
        )
        n_added, fn, fp = misclassified.selectExpr(
            "count_if(NOT in_test)", *test_count_exprs
        ).first()
        history.append(
            (
                pass_number,
                n_training_docs,
                n_added,
                n_test_spam - fn,
                fp,
                fn,
                n_test_ham - fp,
            )
        )
        if n_added == 0:
            break
        additions = misclassified.filter("NOT in_test")
        counts = merge_counts(counts, count_features(additions))
        added_ids = added_ids.unionByName(additions.select(id_col))
        n_training_docs += n_added
    return create_literal_df(vectors.sparkSession, _TRAINING_HISTORY_SCHEMA, history)


def _score_vectors(model: NaiveBayes, vectors: DataFrame) -> DataFrame:
    """Score the vectors, keeping their feature columns so that the result can be used for training."""
    scored = model.score(
        vectors.withColumn("_vector", F.struct("features", "counts")), carry=["_vector"]
    )
    return scored.selectExpr("* EXCEPT (_vector)", "_vector.*")
