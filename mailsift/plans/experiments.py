"""End-to-end experiments, from emails to a report. See :mod:`mailsift.operators.validation` for the protocol."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rates import CONFUSION_COLUMNS, PRIMARY_METRICS
from mailsift.operators.counts import is_hashed, count_features
from mailsift.operators.folds import FoldLayout, get_fold_by_index, list_folds
from mailsift.operators.joins import broadcast_if_small
from mailsift.operators.metrics import confusion_counts, with_metrics
from mailsift.operators.report_text import (
    parse_report_sections,
    stage_order,
    format_report_sections,
)
from mailsift.operators.terms import from_bags, to_documents
from mailsift.operators.validation import (
    experiment,
    build_experiment_models,
    fold_results,
    with_stages_and_summary,
    out_of_fold_models,
)
from mailsift.operators.vectors import (
    WIDTHS,
    build_hashings,
    get_hashings,
    signed,
    to_examples,
    to_vectors,
    create_widths_df,
)
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.folders import read_corpus, read_folds, read_stop_list
from mailsift.sources.reports import (
    append_rows,
    append_text,
    read_paragraphs,
    read_rows,
)
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData
from mailsift.sources.versions import VersionedTable, read_published

# Default stop words: the most frequent function words of the languages in the documents table.
FUNCTION_WORDS = ("a", "and", "de", "der", "in", "is", "la", "of", "the", "this", "to")

TEST_REPORT_SCHEMA = (
    "test_fold string, width int, tp bigint, fp bigint, fn bigint, tn bigint"
)


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    refit: bool = False,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Cross-validate at each width, aggregate across folds, score the test fold, and append the results to a report."""
    data = MailData(spark, data_dir, stop_file)
    hashings = build_hashings(mode, widths)
    counts = experiment(
        to_examples(data.documents(), hashings),
        data.folds(),
        test_fold,
        hashings,
        refit,
    )
    return _append_experiment_report(counts, output)


def experiment_on_stored(
    spark: SparkSession,
    table: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    refit: bool = False,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the experiment on a table written by ``ingest_folders``, ``bag_of_words`` or ``multi_width_features``.

    Precomputed terms and vectors are reused, so ``stop_file`` (a path) applies only to raw ingested text, and stored
    vectors must cover the requested mode and widths. Only folds with at least one row in the table are used.
    """
    source_df = read_published(spark, table)
    hashings = build_hashings(mode, widths)
    if is_hashed(source_df):
        examples = source_df.filter(F.col("width").isin(*widths))
        if get_hashings(examples) != hashings:
            raise ValueError(
                f"{table} lacks {mode} vectors at some of the widths {list(widths)}"
            )
    elif "terms" in source_df.columns:
        examples = to_examples(from_bags(source_df), hashings)
    else:
        examples = to_examples(
            to_documents(source_df, read_stop_list(spark, stop_file)), hashings
        )
    return _append_experiment_report(
        experiment(
            examples, source_df.select("fold").distinct(), test_fold, hashings, refit
        ),
        output,
    )


def experiment_on_folders(
    spark: SparkSession,
    root: str,
    *,
    stop_file: str | None = None,
    test_index: int = 0,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    refit: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the experiment on email directories and a stop-word file, and append one report section per fold.

    ``test_index`` is a zero-based index into the subdirectories of ``root``, sorted in byte order. Returns the result
    rows for this run.
    """
    folds = read_folds(spark, root)
    hashings = build_hashings(mode, widths)
    test_fold = get_fold_by_index(folds, test_index)
    stop_list = read_stop_list(spark, stop_file)
    documents = to_documents(read_corpus(spark, root).drop("name"), stop_list)
    # Materialising the examples is cheaper than re-reading every email file.
    examples = materialize(to_examples(documents, hashings))
    sections = format_report_sections(
        experiment(examples, folds, test_fold, hashings, refit)
    )
    run_path = append_text(
        sections,
        f"{resolve_output_dir(spark, output)}/report",
        "text",
        [stage_order(), "fold"],
    )
    return parse_report_sections(read_paragraphs(spark, run_path))


def append_results(
    spark: SparkSession,
    data_dir: str,
    *,
    test_folds: Sequence[str] = (TEST_FOLD, "set2", TEST_FOLD),
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Evaluate each fold in ``test_folds``, append each run to the same report, and return the full report."""
    data = MailData(spark, data_dir, stop_file)
    report_path = f"{resolve_output_dir(spark, output)}/test_report"
    models = out_of_fold_models(to_vectors(data.documents(), signed(*widths)))
    for test_fold in test_folds:
        predictions = models.score(
            to_vectors(data.split(test_fold)[1], signed(*widths))
        )
        results = confusion_counts(
            predictions, "width", groups=create_widths_df(spark, widths)
        )
        append_rows(
            results.select(F.lit(test_fold).alias("test_fold"), "*"),
            report_path,
            ["width"],
        )
    return read_rows(spark, report_path, TEST_REPORT_SCHEMA)


def table_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "toxic",
    n_folds: int = 10,
    widths: Sequence[int] = WIDTHS,
    mode: str = "signed",
    refit: bool = False,
    stop_words: Sequence[str] = FUNCTION_WORDS,
) -> DataFrame:
    """Run the experiment on the documents and labels tables.

    Folds are assigned by ``doc_id`` modulo ``n_folds``, with fold 0 as the test fold.
    """
    data = MailData(spark, data_dir)
    hashings = build_hashings(mode, widths)
    labels = (
        data.table("labels")
        .select("doc_id", F.col(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    texts = data.texts("documents").join(broadcast_if_small(labels), "doc_id")
    documents = to_documents(
        texts.withColumn("fold", F.pmod("doc_id", F.lit(n_folds))),
        stop_words,
        text="text",
    )
    folds = spark.range(n_folds, numPartitions=1).toDF("fold")
    results = experiment(to_examples(documents, hashings), folds, 0, hashings, refit)
    return results.filter("stage != 'validation'").select(
        "stage", "width", *CONFUSION_COLUMNS
    )


def advance_experiment(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    max_folds: int | None = None,
    folds_per_step: int = 8,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame | None:
    """Start or resume an experiment checkpointed under ``output``, scoring at most ``max_folds`` more folds.

    Returns the results once all folds are complete, otherwise None. Training counts are checkpointed first, then
    results after every ``folds_per_step`` folds, so a restart tokenises only the pending folds. Each configuration
    has its own checkpoints. The corpus must not change between runs.
    """
    data = MailData(spark, data_dir, stop_file)
    hashings = build_hashings(mode, widths)
    config_hash = hashlib.sha256(
        repr((data.data_dir, stop_file, test_fold, hashings)).encode()
    ).hexdigest()[:16]
    counts_table, progress_table, results_table = (
        VersionedTable(spark, f"{output}/experiment-{config_hash}/{name}")
        for name in ("counts", "folds", "results")
    )
    if results_table.latest() is not None:
        return results_table.read()

    folds = materialize(data.folds())
    layout = FoldLayout.of(folds, test_fold)
    layout.require_enough_folds()
    layout.require_test_fold()
    if counts_table.latest() is None:
        counts_table.publish(
            count_features(to_examples(data.training(test_fold), hashings), "fold")
        )
    models = build_experiment_models(
        counts_table.read(), test_fold, layout.last_validation_fold
    )

    completed_df = progress_table.read_all()
    pending_folds = list_folds(
        folds if completed_df is None else folds.join(completed_df, "fold", "left_anti")
    )
    pending_folds.sort(key=lambda fold: fold == test_fold)
    for batch in batched(pending_folds[:max_folds], folds_per_step):
        in_batch = F.col("fold").isin(*batch)
        predictions = models.score(
            to_examples(data.documents().filter(in_batch), hashings)
        )
        progress_table.publish(
            fold_results(predictions, folds.filter(in_batch), hashings)
        )
    if max_folds is not None and len(pending_folds) > max_folds:
        return None
    return results_table.publish(
        with_stages_and_summary(progress_table.read_all(), test_fold).drop("signed")
    )


def resume_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    folds_per_start: Sequence[int | None] = (2, None),
    mode: str = "unsigned",
    output: str | None = None,
) -> DataFrame:
    """Run an experiment incrementally, with each run resuming solely from the saved checkpoints.

    Each entry in ``folds_per_start`` triggers one run that scores at most that many folds (None for all pending folds).
    A final run completes any remaining folds and returns the saved results.
    """
    output_dir = resolve_output_dir(spark, output)
    for max_folds in folds_per_start:
        advance_experiment(spark, data_dir, output_dir, max_folds=max_folds, mode=mode)
    return advance_experiment(spark, data_dir, output_dir, mode=mode)


def _append_experiment_report(counts: DataFrame, output: str | None) -> DataFrame:
    """Append an experiment's confusion counts and metrics to the TSV report, and read back the appended rows."""
    spark = counts.sparkSession
    results = with_metrics(counts.drop("signed"), *PRIMARY_METRICS)
    run_path = append_rows(
        results,
        f"{resolve_output_dir(spark, output)}/report",
        [stage_order(), "fold", "width"],
    )
    return read_rows(spark, run_path, results.schema)
