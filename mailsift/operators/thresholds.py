"""Decision thresholds, ROC AUC and probability calibration from prediction margins.

Predictions with a null margin are skipped. The rest are first aggregated by distinct score, so tied margins collapse
to one row before any sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.rates import safe_divide
from mailsift.operators.metrics import with_metrics
from mailsift.operators.naive_bayes import MARGIN_DECIMALS
from mailsift.operators.ordering import running_totals
from mailsift.session import materialize

_CLASS_SUMS = {"spam": "n_spam", "ham": "n_ham"}


def _histogram(predictions: DataFrame, level_expr: str, *group_cols: str) -> DataFrame:
    return (
        predictions.filter("margin IS NOT NULL")
        .groupBy(*group_cols, F.expr(f"{level_expr} AS level"))
        .agg(
            F.expr("count_if(label = 1) AS n_spam"),
            F.expr("count_if(label = 0) AS n_ham"),
        )
    )


def cutoff_curve(predictions: DataFrame, resolution: int) -> DataFrame:
    """Compute confusion counts and rates when scores at or above each ``level`` are classified as spam.

    A level is the margin quantised in steps of ``1/resolution``.
    """
    histogram = _histogram(predictions, f"bigint(round(margin * {resolution}))")
    counts = running_totals(histogram, F.desc("level"), _CLASS_SUMS).selectExpr(
        "level",
        "spam AS tp",
        "ham AS fp",
        "spam_overall - spam AS fn",
        "ham_overall - ham AS tn",
    )
    return with_metrics(counts, "recall", "precision").withColumn(
        "fp_rate", safe_divide("fp", "fp + tn")
    )


def area_under_curve(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ROC ``auc``: the fraction of spam-ham pairs where spam has the larger margin, with ties counting half.

    Pairs are counted from the running total of ham below each margin, without a cross join.
    """
    histogram = _histogram(
        predictions, f"round(margin, {MARGIN_DECIMALS})", *group_cols
    )
    return (
        running_totals(histogram, "level", {"ham": "n_ham"}, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_spam) AS n_spam"),
            F.expr("sum(n_ham) AS n_ham"),
            F.expr(
                "try_divide(sum(n_spam * (ham - n_ham / 2)), double(sum(n_spam)) * sum(n_ham)) AS auc"
            ),
        )
    )


def thresholds_for_fp_budgets(
    predictions: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Find the lowest ``threshold`` that meets each ``budget`` of false positives per thousand ham emails.

    Thresholds are chosen from the ham margins. Only margins strictly above the threshold are classified as spam.
    """
    histogram = _histogram(predictions, f"round(margin, {MARGIN_DECIMALS})")
    return (
        running_totals(histogram, F.desc("level"), _CLASS_SUMS)
        .selectExpr("*", "spam - n_spam AS tp", "ham - n_ham AS fp")
        .withColumn("budget", F.explode(F.lit(list(budgets))))
        .filter("budget * ham_overall DIV 1000 BETWEEN fp AND ham - 1")
        .selectExpr(
            "budget",
            "level AS threshold",
            "tp",
            "fp",
            "spam_overall - tp AS fn",
            "ham_overall - fp AS tn",
        )
    )


def fit_isotonic_calibration(predictions: DataFrame, resolution: int) -> DataFrame:
    """Estimate the spam ``probability`` at each margin ``level`` by isotonic regression on the labels."""
    histogram = materialize(
        _histogram(predictions, f"bigint(round(margin * {resolution}))").selectExpr(
            "level",
            "n_spam + n_ham AS n_docs",
            "n_spam",
            "double(level) AS _x",
            "n_spam / (n_spam + n_ham) AS _y",
        )
    )
    estimator = IsotonicRegression(
        featuresCol="_x", labelCol="_y", weightCol="n_docs", predictionCol="probability"
    )
    return estimator.fit(histogram).transform(histogram).drop("_x", "_y")
