"""Per-class feature counts: the sufficient statistics for naive Bayes.

*Examples* are labelled documents or labelled vectors. Their *counts* have the columns ``feature``, ``spam`` and
``ham``; any other column is a key that identifies the training set, such as the width or the fold. A feature is a
term or a hash bucket, and the row with a null feature holds the number of examples.

Counts are additive. One pass over the corpus therefore yields the training set of every cross-validation split, month
or mailbox, through sums and differences on a table that is far smaller than the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.vectors import HASHING_COLUMNS

CLASSES = ("spam", "ham")

_CLASS_SIZE_SQL = {
    "spam_docs": "sum(IF(feature IS NULL, spam, 0))",
    "ham_docs": "sum(IF(feature IS NULL, ham, 0))",
    "spam_total": "sum(IF(feature IS NULL, 0, spam))",
    "ham_total": "sum(IF(feature IS NULL, 0, ham))",
}


def is_hashed(df: DataFrame) -> bool:
    """Return whether the examples or counts use hash buckets rather than exact terms."""
    return "width" in df.columns


def get_key_columns(counts: DataFrame, *exclude: str) -> list[str]:
    """Return the columns that identify a training set, other than those in ``exclude``."""
    return [
        column
        for column in counts.columns
        if column not in ("feature", *CLASSES, *exclude)
    ]


def count_features(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Count features and examples per class, grouped by hashing config and ``group_cols``.

    A fractional ``label`` is weighted as ``label`` spam and ``1 - label`` ham.
    """
    if is_hashed(examples):
        keys = [*HASHING_COLUMNS, *group_cols]
        entries = examples.selectExpr(
            "*", "posexplode(concat(features, array(NULL))) AS (_entry, feature)"
        )
        value_sql = "coalesce(get(counts, _entry), 1)"
    else:
        keys = list(group_cols)
        entries = examples.selectExpr(
            "*", "explode(concat(terms, array(NULL))) AS feature"
        )
        value_sql = "1"
    return entries.groupBy(*keys, "feature").agg(
        F.expr(f"sum({value_sql} * label) AS spam"),
        F.expr(f"sum({value_sql} * (1 - label)) AS ham"),
    )


def pool_counts(counts: DataFrame, *sum_over: str) -> DataFrame:
    """Sum the counts of training sets that differ only in the ``sum_over`` columns."""
    return counts.groupBy(*get_key_columns(counts, *sum_over), "feature").agg(
        *(F.expr(f"sum({c}) AS {c}") for c in CLASSES)
    )


def merge_counts(*count_dfs: DataFrame) -> DataFrame:
    """Union the count tables and sum them by key and feature. Keys found in only one input are kept."""
    return pool_counts(reduce(DataFrame.unionByName, count_dfs))


def empty_term_counts(training_sets: DataFrame) -> DataFrame:
    """Return a zero document count for each row of keys, so that empty training sets still have a size."""
    return training_sets.selectExpr(
        "*", "string(NULL) AS feature", "0L AS spam", "0L AS ham"
    )


def zero_counts(training_sets: DataFrame) -> DataFrame:
    """For each row of keys, return a zero count for every bucket and a zero example count."""
    buckets = training_sets.selectExpr(
        "*", "explode(sequence(-1, width - 1)) AS _bucket"
    )
    return buckets.selectExpr(
        "* EXCEPT (_bucket)",
        "nullif(_bucket, -1) AS feature",
        "0L AS spam",
        "0L AS ham",
    )


def cumulative_counts(
    counts: DataFrame, step_col: str, requested_keys: DataFrame, inclusive: bool = False
) -> DataFrame:
    """For each row of ``requested_keys``, sum the hashed counts over all earlier values of ``step_col``.

    Counts with a null step sort first. If ``inclusive``, the current step's counts are included too. Uses one
    running sum per bucket, so the cost is linear rather than quadratic in the number of steps.
    """
    placeholders = zero_counts(
        requested_keys.select(*get_key_columns(counts))
    ).withColumn("_asked", F.lit(True))
    timeline = counts.withColumn("_asked", F.lit(False)).unionByName(placeholders)
    running_window = (
        Window.partitionBy(*get_key_columns(counts, step_col), "feature")
        .orderBy(
            F.asc_nulls_first(step_col),
            F.asc("_asked") if inclusive else F.desc("_asked"),
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = timeline.withColumns(
        {name: F.sum(name).over(running_window) for name in CLASSES}
    )
    return cumulative.filter("_asked AND spam + ham > 0").drop("_asked")


def out_of_fold_counts(counts: DataFrame) -> DataFrame:
    """Given counts by ``fold``, return each fold's features with their counts summed over all other folds.

    Computed as the total minus the fold's own count, so the result is no larger than ``counts`` for any number of folds.
    """
    feature_window = Window.partitionBy(*get_key_columns(counts, "fold"), "feature")
    out_of_fold = counts.withColumns(
        {name: F.sum(name).over(feature_window) - F.col(name) for name in CLASSES}
    )
    return out_of_fold.filter("spam + ham > 0")


def training_set_sizes(counts: DataFrame) -> DataFrame:
    """Return each training set's per-class example counts (``*_docs``), value sums (``*_total``) and vector length."""
    n_features = F.expr("max(bigint(width))" if is_hashed(counts) else "count(feature)")
    return counts.groupBy(*get_key_columns(counts)).agg(
        *_class_size_columns(), n_features.alias("n_features")
    )


def out_of_fold_sizes(counts: DataFrame) -> DataFrame:
    """Given counts by ``fold``, return for each fold the :func:`training_set_sizes` of all other folds combined."""
    keys = get_key_columns(counts, "fold")
    feature_window = Window.partitionBy(*keys, "feature")
    all_folds_window = Window.partitionBy(*keys)
    if is_hashed(counts):
        fold_sizes = training_set_sizes(counts)
        n_features = F.col("n_features")
    else:
        # Count each term once, in its first fold. Holding out a fold removes its unique terms from the lexicon.
        fold_spans = counts.withColumns(
            {
                "_first": F.min("fold").over(feature_window),
                "_last": F.max("fold").over(feature_window),
            }
        )
        fold_sizes = fold_spans.groupBy(*keys, "fold").agg(
            *_class_size_columns(),
            F.expr("count(IF(fold = _first, feature, NULL)) AS _introduced"),
            F.expr("count(IF(_first = _last, feature, NULL)) AS _unique"),
        )
        n_features = F.sum("_introduced").over(all_folds_window) - F.col("_unique")
    out_of_fold_cols = (
        (F.sum(name).over(all_folds_window) - F.col(name)).alias(name)
        for name in _CLASS_SIZE_SQL
    )
    return fold_sizes.select(
        *keys, "fold", *out_of_fold_cols, n_features.alias("n_features")
    )


def _class_size_columns() -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in _CLASS_SIZE_SQL.items()]


def example_counts(counts: DataFrame) -> DataFrame:
    """Return the keys of each training set with its number of examples, ``training_docs``."""
    return counts.filter("feature IS NULL").selectExpr(
        *get_key_columns(counts), "spam + ham AS training_docs"
    )


def unpivot_by_label(counts: DataFrame) -> DataFrame:
    """Unpivot the ``spam`` and ``ham`` columns into ``label`` and ``feature_sum``."""
    return counts.selectExpr(
        "* EXCEPT (spam, ham)", "stack(2, 0, ham, 1, spam) AS (label, feature_sum)"
    )
