"""Metrics from the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``. Spam is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
PRIMARY_METRICS = ("recall", "precision", "f1", "accuracy")

TOTALS = {
    "n": "tp + fp + fn + tn",
    "actual_pos": "tp + fn",
    "actual_neg": "tn + fp",
    "predicted_pos": "tp + fp",
    "predicted_neg": "tn + fn",
    "correct": "tp + tn",
    "errors": "fp + fn",
}

# Numerator and denominator of each rate. With precision P and recall R, half_f1 is 1 / (1/P + 1/R) and
# f1_from_pr is 2PR / (P + R); both are expressed in raw counts to avoid intermediate rounding error.
RATES = {
    "recall": ("tp", "tp + fn"),
    "precision": ("tp", "tp + fp"),
    "tp_share": ("tp", TOTALS["n"]),
    "tn_share": ("tn", TOTALS["n"]),
    "error_rate": ("fp + fn", TOTALS["n"]),
    "accuracy": ("tp + tn", TOTALS["n"]),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
    "half_f1": ("tp", "2 * tp + fp + fn"),
    "f1_from_pr": ("2 * tp", "2 * tp + fp + fn"),
}

ALL_METRICS = (*TOTALS, *RATES)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def metric(name: str) -> Column:
    """Return the column expression for the named total or rate."""
    return (
        F.expr(TOTALS[name]) if name in TOTALS else safe_divide(*RATES[name])
    ).alias(name)


def format_rate(rate: Column) -> Column:
    """Format a rate, rounding its exact binary value half to even: 1/16 becomes 0.062 and 1/80 becomes 0.013."""
    # format_number treats 0.0005 as an exact tie, although the nearest double is slightly larger.
    return F.when(rate == 0.0005, "0.001").otherwise(F.format_number(rate, 3))
