"""Approximate vocabulary statistics, using fixed-size sketches to avoid shuffling the vocabulary.

Sketches are merged in two stages, so that no task has to merge one sketch per input partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256

# A theta sketch of 2^15 hashes is exact up to that many terms; above that, its standard error is 0.55%.
THETA_BITS = 15


def _explode_terms(documents: DataFrame, *group_cols: str) -> DataFrame:
    return documents.selectExpr(
        *group_cols, f"spark_partition_id() % {MERGE_GROUPS} AS _merge_group", "terms"
    ).selectExpr(*group_cols, "_merge_group", "explode(terms) AS term")


def estimate_vocabulary_size(documents: DataFrame) -> DataFrame:
    """Return exact term ``occurrences`` and a distinct term count ``estimate`` per ``fold``.

    The row with a null ``fold`` covers all folds. The sketch retains the smallest hashes, so the estimate is
    independent of row order and partitioning.
    """
    # Hash the terms first because the sketch ignores empty strings.
    partial_sketches = (
        _explode_terms(documents, "fold")
        .groupBy("fold", "_merge_group")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.theta_sketch_agg(F.xxhash64("term"), THETA_BITS).alias("sketch"),
        )
    )
    return partial_sketches.rollup("fold").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_BITS)).alias(
            "estimate"
        ),
    )


def frequent_terms(documents: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Return every ``term`` with at least ``share`` of the ``total`` occurrences, and none below ``share - tolerance``.

    ``estimate`` never undercounts a term, and overcounts by at most ``tolerance * total``.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            f"need 0 < tolerance < share <= 1, got tolerance {tolerance} and share {share}"
        )
    # A frequent-items sketch has an error bound of 3.5 / slots of the total and a load factor of 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / tolerance)
    max_candidates = math.ceil(1 / (share - tolerance))
    max_items_tracked = max(max_items_tracked, max_candidates)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_candidates})"
    return (
        _explode_terms(documents)
        .groupBy("_merge_group")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        )
        .groupBy(F.expr(f"_merge_group DIV {MERGE_GROUPS}"))
        .agg(F.expr("sum(total) AS total"), F.expr(f"{top_k_expr} AS top"))
        .selectExpr("inline(top) AS (term, estimate)", "total")
        .filter(f"estimate >= {share}BD * total")
    )
