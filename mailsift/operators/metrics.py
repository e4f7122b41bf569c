"""Evaluation metrics: confusion counts, rates and confidence intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.functions.rates import CONFUSION_COLUMNS, metric

# The (label, prediction) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    predictions: DataFrame, *group_cols: str, groups: DataFrame | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, grouped by ``group_cols``.

    Groups listed in ``groups`` always appear in the output, with zero counts if they have no predictions.
    """
    outcomes = predictions.select(*group_cols, "label", "prediction")
    if groups is not None:
        outcomes = outcomes.unionByName(groups, allowMissingColumns=True)
    return outcomes.groupBy(*group_cols).agg(
        *(
            F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
            for cell, (label, prediction) in OUTCOMES.items()
        )
    )


def pool_confusion_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum confusion counts. Rates computed from the sums are micro-averaged: every prediction has equal weight."""
    return counts.groupBy(*group_cols).agg(
        *(F.expr(f"zeroifnull(sum({cell})) AS {cell}") for cell in CONFUSION_COLUMNS)
    )


def with_metrics(counts: DataFrame, *metric_names: str) -> DataFrame:
    """Add the named totals and rates from :mod:`mailsift.functions.rates` to confusion counts."""
    return counts.select("*", *(metric(name) for name in metric_names))


def contingency(predictions: DataFrame) -> DataFrame:
    """Build the nine-cell contingency table of ``predicted`` by ``actual``, each ``spam``, ``ham`` or ``total``."""
    class_names = ("ham", "spam")
    cells_sql = ", ".join(
        f"'{class_names[pred]}', '{class_names[label]}', {cell}"
        for cell, (label, pred) in OUTCOMES.items()
    )
    return (
        confusion_counts(predictions)
        .selectExpr(f"stack(4, {cells_sql}) AS (predicted, actual, n)")
        .cube("predicted", "actual")
        .agg(F.expr("sum(n) AS n"))
        .fillna("total")
    )


def with_f1_interval(
    counts: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Add the bootstrap percentile interval for F1, ``low`` to ``high``, to confusion counts.

    Sampling n predictions with replacement is equivalent to one multinomial draw over the confusion matrix cells, so
    the predictions themselves are never resampled and the cost does not depend on their number.
    """
    tail_prob = (1 - confidence) / 2

    def bootstrap_interval(
        true_positives: int, errors: int, true_negatives: int
    ) -> np.ndarray:
        cells = np.array([true_positives, errors, true_negatives])
        if not cells.any():
            return np.zeros(2)
        samples = np.random.default_rng(seed).multinomial(
            cells.sum(), cells / cells.sum(), n_resamples
        )
        return np.quantile(
            2 * samples[:, 0] / np.maximum(2 * samples[:, 0] + samples[:, 1], 1),
            [tail_prob, 1 - tail_prob],
        )

    def add_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = np.array(
                [
                    bootstrap_interval(row.tp, row.fp + row.fn, row.tn)
                    for row in batch.itertuples()
                ]
            ).reshape(-1, 2)
            yield batch.assign(low=bounds[:, 0], high=bounds[:, 1])

    return counts.mapInPandas(
        add_intervals,
        StructType(list(counts.schema)).add("low", "double").add("high", "double"),
    )
