"""Evaluate the classifier on the test fold and on later email."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rates import ALL_METRICS, CONFUSION_COLUMNS, PRIMARY_METRICS
from mailsift.operators.bounded import create_literal_df
from mailsift.operators.counts import (
    cumulative_counts,
    example_counts,
    pool_counts,
    count_features,
)
from mailsift.operators.folds import FoldLayout
from mailsift.operators.metrics import confusion_counts, with_metrics
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.report_text import result_line
from mailsift.operators.terms import to_documents
from mailsift.operators.validation import train_and_score
from mailsift.operators.vectors import (
    LEXICON,
    MODES,
    WIDTHS,
    HashingConfig,
    hashed,
    signed,
    to_vectors,
    create_widths_df,
)
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.reports import append_rows, append_text
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData


def classification_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute confusion counts and all metrics on the test fold for each hash width."""
    train_df, test_df = MailData(spark, data_dir, stop_file).split(test_fold)
    predictions = train_and_score(train_df, test_df, hashings=hashed(mode, *widths))
    return with_metrics(
        confusion_counts(predictions, "width", groups=create_widths_df(spark, widths)),
        *ALL_METRICS,
    )


def metrics_report_long(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    width: int = 1000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return test-fold confusion counts and metrics in long format for exact and hashed features."""
    counts = _evaluate_exact_and_hashed(
        MailData(spark, data_dir, stop_file), test_fold, hashed(mode, width)
    )
    return with_metrics(counts, *ALL_METRICS).unpivot(
        "config", [*CONFUSION_COLUMNS, *ALL_METRICS], "metric", "value"
    )


def metrics_report_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    width: int = 1000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Append test results for exact and hashed features to a report, one spreadsheet row per config."""
    counts = _evaluate_exact_and_hashed(
        MailData(spark, data_dir, stop_file), test_fold, hashed(mode, width)
    )
    lines = materialize(counts.select("config", result_line().alias("line")))
    append_text(
        lines, f"{resolve_output_dir(spark, output)}/line_report", "line", ["config"]
    )
    return lines


def holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute test-fold metrics for the last cross-validation model and a model refitted on all non-test folds."""
    data = MailData(spark, data_dir, stop_file)
    last_fold = FoldLayout.of(data.folds(), test_fold).last_validation_fold
    train_df, test_df = (
        to_vectors(documents, hashed(mode, *widths))
        for documents in data.split(test_fold)
    )
    counts = count_features(
        train_df.withColumn("is_last", F.col("fold") == F.lit(last_fold)), "is_last"
    )
    models_expr = "array('refit', 'last_fold')"
    counts = counts.withColumn(
        "final_model", F.expr(f"explode(IF(is_last, array('refit'), {models_expr}))")
    )
    predictions = NaiveBayes.from_counts(
        materialize(pool_counts(counts, "is_last"))
    ).score(test_df)
    groups = create_widths_df(spark, widths).withColumn(
        "final_model", F.expr(f"explode({models_expr})")
    )
    return with_metrics(
        confusion_counts(predictions, "final_model", "width", groups=groups),
        *PRIMARY_METRICS,
    )


def cross_corpus_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    test_dir: str | None = None,
    modes: Sequence[str] = MODES,
    width: int = 1000,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Train on the full corpus and score a separate corpus to measure generalisation.

    The test corpus is read from ``test_dir`` and defaults to user-labelled incoming email. It is not used to fit
    the vocabulary or the model. Confusion counts and metrics for each mode are appended to a report.
    """
    data = MailData(spark, data_dir, stop_file)
    if test_dir is None:
        id_col = "message_id"
        test_df = data.reported_messages()
    else:
        files = (
            MailData(spark, test_dir).files().select("file_path", "label", "contents")
        )
        id_col = "file_path"
        test_df = to_documents(files, data.stop_list)
    hashings = [
        hashing for mode in set(modes) - {LEXICON} for hashing in hashed(mode, width)
    ]
    predictions = materialize(
        train_and_score(data.documents(), test_df, LEXICON in modes, hashings)
    )
    results = with_metrics(
        _confusion_counts_by_config(predictions, LEXICON in modes, hashings),
        *PRIMARY_METRICS,
    ).drop("width", "signed")
    append_rows(
        results, f"{resolve_output_dir(spark, output)}/cross_corpus_report", ["config"]
    )
    return predictions.select("config", id_col, "label", "margin", "prediction")


def forward_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Run walk-forward validation, scoring each month with a model trained only on earlier months."""
    dated_docs = (
        MailData(spark, data_dir, stop_file)
        .documents("modified_at")
        .filter("modified_at IS NOT NULL")
    )
    documents = dated_docs.selectExpr(
        "file_path", "label", "trunc(date(modified_at), 'month') AS month", "terms"
    )
    vectors = materialize(to_vectors(documents, signed(width)))
    monthly_counts = materialize(count_features(vectors, "month"))
    train_counts = materialize(
        cumulative_counts(monthly_counts, "month", example_counts(monthly_counts))
    )
    results = confusion_counts(
        NaiveBayes.from_counts(train_counts).score(vectors), "month"
    ).join(example_counts(train_counts), "month")
    return with_metrics(
        results.selectExpr(
            "date_format(month, 'yyyy-MM') AS month",
            "training_docs",
            *CONFUSION_COLUMNS,
        ),
        "f1",
    )


def _evaluate_exact_and_hashed(
    data: MailData, test_fold: str, hashings: Sequence[HashingConfig]
) -> DataFrame:
    """Return test-fold confusion counts for exact terms and hashed vectors."""
    return _confusion_counts_by_config(
        train_and_score(*data.split(test_fold), lexicon=True, hashings=hashings),
        True,
        hashings,
    )


def _confusion_counts_by_config(
    predictions: DataFrame, include_lexicon: bool, hashings: Sequence[HashingConfig]
) -> DataFrame:
    """Return confusion counts for each requested feature config, with zeros for configs that have no predictions."""
    configs = [(LEXICON, None, None)] * include_lexicon + [
        (hashing.name, *hashing) for hashing in hashings
    ]
    groups = create_literal_df(
        predictions.sparkSession, "config string, width int, signed boolean", configs
    )
    return confusion_counts(predictions, *groups.columns, groups=groups)
