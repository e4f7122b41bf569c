"""Evaluation protocols: train/test evaluation, cross-validation, and experiments that combine them.

An *experiment* holds out one fold for testing. Each other fold is validated by a model trained on the remaining
folds, the validation counts are pooled into a summary, and a final model scores the test fold.

Every split is scored in the same pass over the examples, so the number of passes does not depend on the number of
folds or widths. Examples are computed once for counting and again for scoring, because a checkpoint would be two to
three times the size of the corpus. Pass checkpointed examples if they cost more to recompute than to store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mailsift.functions.rates import CONFUSION_COLUMNS
from mailsift.operators.bounded import create_single_column_df
from mailsift.operators.counts import pool_counts, count_features
from mailsift.operators.folds import FoldLayout, split_train_test, list_folds
from mailsift.operators.metrics import confusion_counts, pool_confusion_counts
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.packed import pack_capacity
from mailsift.operators.vectors import (
    HASHING_COLUMNS,
    HashingConfig,
    config_name,
    to_vectors,
)
from mailsift.session import materialize

ALL_FOLDS = "all"


def with_hashing_columns(rows: DataFrame) -> DataFrame:
    """Add null ``signed`` and ``width`` columns to lexicon results to match the schema of hashed results."""
    if "width" in rows.columns:
        return rows
    return rows.selectExpr("*", "boolean(NULL) AS signed", "int(NULL) AS width")


def cross_join_hashings(
    rows: DataFrame, hashings: Sequence[HashingConfig] | None
) -> DataFrame:
    """Replicate the rows for each hashing config, or add null hashing columns if ``hashings`` is None."""
    if hashings is None:
        return with_hashing_columns(rows)
    stack_args = ", ".join(f"{hashing.signed}, {hashing.width}" for hashing in hashings)
    return rows.selectExpr(
        "*", f"stack({len(hashings)}, {stack_args}) AS (signed, width)"
    )


def union_by_config(*results: DataFrame) -> DataFrame:
    """Union lexicon and hashed results, adding a ``config`` column that names each row's feature settings."""
    combined = reduce(DataFrame.unionByName, map(with_hashing_columns, results))
    return combined.select(config_name(), "*")


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    lexicon: bool = False,
    hashings: Sequence[HashingConfig] = (),
) -> DataFrame:
    """Train on ``train_df`` and score ``test_df``, using lexicon features, hashed features or both."""
    if not lexicon and not hashings:
        raise ValueError("choose lexicon features, hashed features or both")
    results = []
    if lexicon:
        results.append(NaiveBayes.train(train_df).score(test_df))
    if hashings:
        results.append(
            NaiveBayes.train(to_vectors(train_df, hashings)).score(
                to_vectors(test_df, hashings)
            )
        )
    return union_by_config(*results)


def out_of_fold_models(examples: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
    """Train one model per fold, each on all the other folds."""
    return NaiveBayes.leaving_each_fold_out(
        materialize(count_features(examples, "fold")), smoothing
    )


def score_out_of_fold(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Score each example with a model trained without its fold."""
    return out_of_fold_models(examples, smoothing).score(examples)


def build_final_models(
    counts: DataFrame, test_fold: Any, excluded_fold: Any = None, smoothing: float = 1.0
) -> NaiveBayes:
    """Build the test fold's models from per-fold counts, training on all other folds except ``excluded_fold``."""
    train_counts = split_train_test(counts, test_fold)[0].filter(
        ~F.col("fold").eqNullSafe(F.lit(excluded_fold))
    )
    return NaiveBayes.from_counts(
        pool_counts(train_counts.withColumn("fold", F.lit(test_fold))), smoothing
    )


def build_experiment_models(
    counts: DataFrame, test_fold: Any, excluded_fold: Any = None, smoothing: float = 1.0
) -> NaiveBayes:
    """Build an experiment's validation and test models from per-fold counts.

    ``test_fold`` and ``excluded_fold`` may be columns of ``counts``, to build several experiments at once.
    """
    validation_models = NaiveBayes.leaving_each_fold_out(
        split_train_test(counts, test_fold)[0], smoothing
    )
    return validation_models.union(
        build_final_models(counts, test_fold, excluded_fold, smoothing)
    )


def fold_results(
    predictions: DataFrame, folds: DataFrame, hashings: Sequence[HashingConfig] | None
) -> DataFrame:
    """Compute confusion counts per fold and hashing config, with zeros for groups that have no predictions."""
    groups = cross_join_hashings(folds, hashings)
    return confusion_counts(
        with_hashing_columns(predictions), "fold", *HASHING_COLUMNS, groups=groups
    )


def with_stages_and_summary(results: DataFrame, test_fold: Any) -> DataFrame:
    """Tag each fold's counts with its ``stage``, and add ``summary`` rows that pool the validation folds."""
    stages = F.when(
        F.col("fold") == F.lit(test_fold), F.expr("map('test', string(fold))")
    ).otherwise(F.expr(f"map('validation', string(fold), 'summary', '{ALL_FOLDS}')"))
    stage_results = results.select(
        "*", F.explode(stages).alias("stage", "_fold")
    ).withColumn("fold", F.col("_fold"))
    return pool_confusion_counts(
        stage_results, "stage", *results.drop(*CONFUSION_COLUMNS).columns
    )


def experiment(
    examples: DataFrame,
    folds: DataFrame,
    test_fold: Any,
    hashings: Sequence[HashingConfig] | None,
    refit: bool = False,
    smoothing: float = 1.0,
) -> DataFrame:
    """Run an experiment and return confusion counts by ``stage``, ``fold`` and hashing config.

    ``examples`` holds vectors built with ``hashings``, or documents if that is None. ``folds`` lists the distinct
    folds, including empty ones. The test fold is scored by the last validation fold's model or, if ``refit`` is set,
    by a model trained on all non-test folds.
    """
    layout = FoldLayout.of(folds, test_fold)
    layout.require_enough_folds()
    layout.require_test_fold()
    excluded_fold = None if refit else layout.last_validation_fold
    counts = materialize(
        count_features(split_train_test(examples, test_fold)[0], "fold")
    )
    predictions = build_experiment_models(
        counts, test_fold, excluded_fold, smoothing
    ).score(examples)
    return with_stages_and_summary(
        fold_results(predictions, folds, hashings), test_fold
    )


def nested_cross_validate(
    documents: DataFrame, hashings: Sequence[HashingConfig]
) -> DataFrame:
    """Run nested cross-validation, using each fold as ``test_fold``.

    Returns pooled validation counts and, where ``is_test`` is true, the refitted model's test counts. Every document
    is scored once per test fold. Test folds are batched so that the models for each pass fit in a broadcast.
    """
    spark = documents.sparkSession
    vectors = materialize(to_vectors(documents, hashings))
    counts = materialize(count_features(vectors, "fold"))
    folds = list_folds(counts.select("fold").distinct())
    # The counts are small until replicated for each test fold, so Spark would otherwise use too few partitions.
    repartitioned_counts = counts.repartition(
        spark.sparkContext.defaultParallelism, "feature"
    )

    def evaluate_batch(test_folds: Sequence) -> DataFrame:
        fold_array = F.lit(list(test_folds)).cast(
            ArrayType(counts.schema["fold"].dataType)
        )
        models = build_experiment_models(
            repartitioned_counts.withColumn("test_fold", F.explode(fold_array)),
            F.col("test_fold"),
        )
        predictions = models.score(vectors).withColumn(
            "is_test", F.expr("fold = test_fold")
        )
        stages = create_single_column_df(
            spark, "is_test boolean", [False, True]
        ).withColumn("test_fold", F.explode(fold_array))
        groups = cross_join_hashings(stages, hashings)
        return materialize(
            confusion_counts(predictions, *groups.columns, groups=groups)
        )

    if not folds:
        return evaluate_batch([])
    batch_size = max(
        pack_capacity(spark)
        // (len(folds) * sum(hashing.width for hashing in hashings)),
        1,
    )
    return reduce(
        DataFrame.unionByName, map(evaluate_batch, batched(folds, batch_size))
    )
