"""Cross-validation jobs. Each non-test fold is scored by a model trained on the other non-test folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rates import CONFUSION_COLUMNS, PRIMARY_METRICS
from mailsift.operators.bounded import create_single_column_df
from mailsift.operators.counts import empty_term_counts, count_features
from mailsift.operators.folds import FoldLayout, split_train_test
from mailsift.operators.metrics import (
    confusion_counts,
    contingency,
    with_f1_interval,
    with_metrics,
)
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.validation import (
    union_by_config,
    fold_results,
    out_of_fold_models,
    score_out_of_fold,
)
from mailsift.operators.vectors import (
    LEXICON,
    WIDTHS,
    hashed,
    signed,
    to_vectors,
    unsigned,
    create_widths_df,
)
from mailsift.session import materialize
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData


def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return every validation prediction at each width, so that errors can be traced to individual emails."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).training(test_fold), hashed(mode, *widths)
    )
    return score_out_of_fold(vectors).select(
        "file_path", "width", "fold", "label", "margin", "prediction"
    )


def suspect_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    min_doubt: float = 10.0,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """List emails that are probably mislabelled by their file name, for manual review.

    ``doubt`` is the out-of-fold model's margin in favour of the opposite class. Every fold is checked, since label
    errors in the test fold also distort results.
    """
    predictions = score_out_of_fold(
        to_vectors(MailData(spark, data_dir, stop_file).documents(), signed(width))
    )
    label_error_scores = predictions.selectExpr(
        "file_path", "label", "IF(label = 1, -margin, margin) AS doubt"
    )
    return label_error_scores.filter(F.col("doubt") >= min_doubt)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute confusion counts and metrics per validation fold and width, without reading the test fold."""
    data = MailData(spark, data_dir, stop_file)
    hashings = hashed(mode, *widths)
    folds = materialize(data.folds())
    layout = FoldLayout.of(folds, test_fold)
    layout.require_enough_folds()
    layout.require_test_fold()
    predictions = score_out_of_fold(to_vectors(data.training(test_fold), hashings))
    results = fold_results(predictions, split_train_test(folds, test_fold)[0], hashings)
    return with_metrics(results.drop("signed"), *PRIMARY_METRICS)


def cross_validate_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Cross-validate on lexicon features. Each split has its own lexicon, so no validation term leaks into training."""
    data = MailData(spark, data_dir, stop_file)
    folds = materialize(data.folds())
    FoldLayout.of(folds).require_enough_folds()
    folds = split_train_test(folds, test_fold)[0]
    documents = data.training(test_fold)
    counts = materialize(
        count_features(documents, "fold").unionByName(empty_term_counts(folds))
    )
    models = NaiveBayes.leaving_each_fold_out(counts)
    results = confusion_counts(models.score(documents), "fold", groups=folds).join(
        models.classes, "fold", "left"
    )
    return with_metrics(
        results.selectExpr(
            "fold", "zeroifnull(n_features) AS lexicon_size", *CONFUSION_COLUMNS
        ),
        *PRIMARY_METRICS,
    )


def pooled_cv_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compare signed hashing, unsigned hashing and lexicon features by their pooled validation metrics."""
    documents = materialize(MailData(spark, data_dir, stop_file).training(test_fold))
    hashings = signed(*widths) + unsigned(*widths)
    predictions = union_by_config(
        out_of_fold_models(documents).score(documents),
        score_out_of_fold(to_vectors(documents, hashings)),
    )
    configs = create_single_column_df(
        spark, "config string", [LEXICON, *(hashing.name for hashing in hashings)]
    )
    return with_metrics(
        confusion_counts(predictions, "config", groups=configs), "f1", "accuracy"
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 10000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Count true positives, false positives, false negatives and true negatives per mailbox, with spam as positive."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).training(test_fold, "mailbox_id"),
        signed(width),
    )
    return confusion_counts(
        score_out_of_fold(vectors).filter("mailbox_id IS NOT NULL"), "mailbox_id"
    )


def contingency_table(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 1000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Cross-tabulate predicted against actual class, with row, column and grand totals."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=[width], test_fold=test_fold, stop_file=stop_file
    )
    return contingency(predictions)


def fold_average_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute each metric's mean, standard deviation and range per width, weighting all scored folds equally."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=widths, test_fold=test_fold, stop_file=stop_file
    )
    return (
        with_metrics(confusion_counts(predictions, "width", "fold"), *PRIMARY_METRICS)
        .unionByName(create_widths_df(spark, widths), allowMissingColumns=True)
        .unpivot("width", list(PRIMARY_METRICS), "metric", "value")
        .groupBy("width", "metric")
        .agg(
            F.expr("count(value) AS n_folds"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS stddev"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
        )
    )


def bootstrap_f1_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = 0.95,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each width's pooled F1, to distinguish real gains from noise."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=widths, test_fold=test_fold, stop_file=stop_file
    )
    counts = with_metrics(
        confusion_counts(predictions, "width", groups=create_widths_df(spark, widths)),
        "n",
        "f1",
    )
    return with_f1_interval(counts, confidence).drop(*CONFUSION_COLUMNS)
