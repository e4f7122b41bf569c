"""Hyperparameter tuning jobs: hash width, signed hashing, smoothing, stop list, lexicon size and training set size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.rates import CONFUSION_COLUMNS, safe_divide
from mailsift.operators.bounded import create_single_column_df, create_literal_df
from mailsift.operators.counts import (
    cumulative_counts,
    example_counts,
    pool_counts,
    training_set_sizes,
    count_features,
)
from mailsift.operators.folds import FoldLayout, split_train_test
from mailsift.operators.metrics import confusion_counts, with_metrics
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.term_ranking import top_terms_by_chi_square
from mailsift.operators.validation import (
    nested_cross_validate,
    out_of_fold_models,
    score_out_of_fold,
)
from mailsift.operators.vectors import (
    WIDTHS,
    signed,
    to_vectors,
    unsigned,
    create_widths_df,
)
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.models import ModelSettings, save_model
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData


def select_width(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Select the smallest width with the best pooled validation F1, then refit, save and test the model once."""
    data = MailData(spark, data_dir, stop_file)
    training, test = data.split(test_fold)
    vectors = materialize(to_vectors(training, signed(*widths)))
    counts = materialize(count_features(vectors, "fold"))
    predictions = NaiveBayes.leaving_each_fold_out(counts).score(vectors)
    validation = with_metrics(
        confusion_counts(predictions, "width", groups=create_widths_df(spark, widths)),
        "f1",
    )
    best = validation.orderBy(F.desc("f1"), "width").first()

    pooled_counts = pool_counts(counts.filter(F.col("width") == best.width), "fold")
    settings = ModelSettings(data.stop_list, signed(best.width))
    model = save_model(
        pooled_counts, f"{resolve_output_dir(spark, output)}/model", settings
    )
    results = confusion_counts(model.score(to_vectors(test, signed(best.width))))
    return results.select(
        F.lit(best.width).alias("width"),
        F.lit(best.f1).alias("validation_f1"),
        *CONFUSION_COLUMNS,
    )


def nested_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Repeat width selection with each fold held out, for an unbiased estimate of the tuned model's performance."""
    data = MailData(spark, data_dir, stop_file)
    FoldLayout.of(data.folds()).require_enough_folds()
    return (
        with_metrics(nested_cross_validate(data.documents(), signed(*widths)), "f1")
        .groupBy("test_fold", "width")
        .agg(
            F.expr("max(f1) FILTER (WHERE NOT is_test) AS validation_f1"),
            *(
                F.expr(f"max({column}) FILTER (WHERE is_test) AS {column}")
                for column in CONFUSION_COLUMNS
            ),
        )
        .groupBy("test_fold")
        .agg(
            F.expr(
                "max_by(struct(width, validation_f1, tp, fp, fn, tn), struct(validation_f1, -width)) AS best"
            )
        )
        .select("test_fold", "best.*")
    )


def width_search(
    spark: SparkSession,
    data_dir: str,
    *,
    first_width: int = 100,
    max_doublings: int = 13,
    patience: int = 2,
    widths_per_pass: int = 5,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Double the width, stopping early after ``patience`` consecutive widths fail to beat the best validation error."""
    documents = materialize(MailData(spark, data_dir, stop_file).training(test_fold))
    candidate_widths = [first_width << step for step in range(max_doublings + 1)]

    def iter_errors_by_width() -> Iterator[tuple[int, int]]:
        for widths in batched(candidate_widths, widths_per_pass):
            predictions = score_out_of_fold(to_vectors(documents, signed(*widths)))
            errors = dict(
                predictions.filter("prediction != label")
                .groupBy("width")
                .count()
                .collect()
            )
            yield from ((width, errors.get(width, 0)) for width in widths)

    trials = []
    for width, errors in iter_errors_by_width():
        trials.append(
            (
                width,
                errors,
                all(errors < previous_errors for _, previous_errors, _ in trials),
            )
        )
        if not any(improved for _, _, improved in trials[-patience:]):
            break
    return create_literal_df(
        spark, "width int, errors bigint, improved boolean", trials
    )


def signing_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compare signed and unsigned hashing using McNemar's statistic on paired validation predictions."""
    training = MailData(spark, data_dir, stop_file).training(test_fold)
    paired_outcomes = (
        score_out_of_fold(to_vectors(training, signed(*widths) + unsigned(*widths)))
        .groupBy("width", "file_path")
        .agg(
            F.expr("bool_or(signed AND prediction = label) AS signed_right"),
            F.expr("bool_or(NOT signed AND prediction = label) AS unsigned_right"),
        )
    )
    return (
        paired_outcomes.unionByName(
            create_widths_df(spark, widths), allowMissingColumns=True
        )
        .groupBy("width")
        .agg(
            F.expr("count_if(signed_right AND unsigned_right) AS both_right"),
            F.expr("count_if(signed_right AND NOT unsigned_right) AS only_signed"),
            F.expr("count_if(NOT signed_right AND unsigned_right) AS only_unsigned"),
            F.expr("count_if(NOT signed_right AND NOT unsigned_right) AS both_wrong"),
        )
        .withColumn(
            "statistic",
            safe_divide(
                "pow(only_signed - only_unsigned, 2)", "only_signed + only_unsigned"
            ),
        )
    )


def smoothing_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothings: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Cross-validate the exact-term classifier for each smoothing value."""
    alphas = sorted({float(smoothing) for smoothing in smoothings})
    documents = materialize(MailData(spark, data_dir, stop_file).training(test_fold))
    predictions = out_of_fold_models(documents).score_at(documents, alphas)
    results = confusion_counts(
        predictions,
        "smoothing",
        groups=create_single_column_df(spark, "smoothing double", alphas),
    )
    smoothing_str = F.regexp_replace(F.col("smoothing").cast("string"), r"\.0$", "")
    return with_metrics(results.withColumn("smoothing", smoothing_str), "f1")


def stop_list_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 3000,
    lists_per_pass: int = 8,
    test_fold: str = TEST_FOLD,
) -> DataFrame:
    """Compare training data size and test results across stop lists, including a baseline with no stop list."""
    data = MailData(spark, data_dir)

    def evaluate_stop_lists(stop_files: Sequence[str | None]) -> DataFrame:
        names = [
            "none" if stop_file is None else f"file:{stop_file}"
            for stop_file in stop_files
        ]
        documents = data.documents_by_stop_file(stop_files).withColumn(
            "stop_list", F.lit(names)[F.col("stop_list")]
        )
        training, test = split_train_test(documents, test_fold)
        # A single unsigned bucket counts all occurrences, so the training pass also computes the training set sizes.
        counts = materialize(
            count_features(
                to_vectors(training, signed(width) + unsigned(1)), "stop_list"
            )
        )
        sizes = training_set_sizes(counts.filter("NOT signed")).selectExpr(
            "stop_list",
            "spam_docs + ham_docs AS training_docs",
            "spam_total + ham_total AS occurrences",
        )
        predictions = NaiveBayes.from_counts(counts.filter("signed")).score(
            to_vectors(test, signed(width))
        )
        results = confusion_counts(
            predictions,
            "stop_list",
            groups=create_single_column_df(spark, "stop_list string", names),
        )
        return sizes.join(results, "stop_list", "right").fillna(0)

    stop_file_rows = (
        data.table("stop_lines").select("stop_file").distinct().toLocalIterator()
    )
    batches = batched(
        chain([None], (row.stop_file for row in stop_file_rows)), lists_per_pass
    )
    return with_metrics(
        reduce(DataFrame.unionByName, map(evaluate_stop_lists, batches)), "f1"
    )


def lexicon_size_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Evaluate chi-square feature selection at lexicon sizes comparable to the hash widths."""
    training, test = MailData(spark, data_dir, stop_file).split(test_fold)
    training = materialize(training)
    sizes = sorted(set(sizes))
    exploded_sizes = F.explode(F.lit(sizes))
    # Safe to broadcast: the row count is bounded by the largest lexicon size.
    ranks = F.broadcast(
        top_terms_by_chi_square(training, sizes[-1]).select("feature", "rank")
    )
    counts = (
        count_features(training)
        .join(ranks, "feature", "left")
        .withColumn("size", exploded_sizes)
        .filter("feature IS NULL OR rank <= size")
        .drop("rank")
    )
    models = NaiveBayes.from_counts(materialize(counts))
    predictions = models.score(test.withColumn("size", exploded_sizes))
    results = confusion_counts(
        predictions, "size", groups=create_single_column_df(spark, "size int", sizes)
    )
    joined = results.join(models.classes, "size", "left")
    return with_metrics(
        joined.selectExpr(
            "size", "zeroifnull(n_features) AS n_features", *CONFUSION_COLUMNS
        ),
        "f1",
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Evaluate models trained on the first 1, 2, ..., n folds to show whether more labelled data would help."""
    training, test = (
        to_vectors(documents, signed(*widths))
        for documents in MailData(spark, data_dir, stop_file).split(test_fold)
    )
    counts = materialize(
        count_features(training.withColumnRenamed("fold", "last_fold"), "last_fold")
    )
    running_counts = materialize(
        cumulative_counts(counts, "last_fold", example_counts(counts), inclusive=True)
    )
    training_sizes = example_counts(running_counts).drop("signed")
    results = confusion_counts(
        NaiveBayes.from_counts(running_counts).score(test), "width", "last_fold"
    )
    n_folds = (
        F.row_number()
        .over(Window.partitionBy("width").orderBy("last_fold"))
        .alias("n_folds")
    )
    curve = training_sizes.join(results, ["width", "last_fold"], "left").fillna(0)
    return with_metrics(
        curve.select("width", n_folds, "training_docs", *CONFUSION_COLUMNS), "f1"
    )
