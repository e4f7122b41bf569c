"""Tests for computing and formatting classification metrics."""

from pyspark.sql import functions as F

from mailsift.functions.rates import RATES, format_rate
from mailsift.operators.bounded import create_single_column_df, create_literal_df
from mailsift.operators.metrics import confusion_counts, with_f1_interval, with_metrics
from tests.compare import assert_rows_equal, collect_rows

COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def test_undefined_rates_default_to_zero(spark):
    expected = [
        (3, 1, 2, 4, 0.6, 0.75, 0.3, 0.4, 0.3, 0.7, 2 / 3, 1 / 3, 2 / 3),
        (2, 0, 0, 2, 1.0, 1.0, 0.5, 0.5, 0.0, 1.0, 1.0, 0.5, 1.0),
        (0, 0, 0, 5, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0),
        (0, 0, 0, 0, *[0.0] * 9),
    ]
    assert_rows_equal(
        with_metrics(
            create_literal_df(spark, COUNTS_SCHEMA, [row[:4] for row in expected]),
            *RATES,
        ),
        expected,
    )


def test_confusion_counts_fill_missing_groups_with_zeros(spark):
    predictions_df = create_literal_df(
        spark, "fold string, label int, prediction int", [("a", 1, 0), ("a", 0, None)]
    )
    counts_df = confusion_counts(
        predictions_df,
        "fold",
        groups=create_single_column_df(spark, "fold string", ["a", "b"]),
    )
    assert_rows_equal(counts_df, [("a", 0, 0, 1, 0), ("b", 0, 0, 0, 0)])


def test_format_rate_rounds_exact_binary_value(spark):
    rates = sorted(
        {k / n for n in [*range(1, 200), 2000, 4000, 16000] for k in range(n + 1)}
    )
    formatted_df = create_single_column_df(spark, "rate double", rates).select(
        "rate", format_rate(F.col("rate"))
    )
    assert collect_rows(formatted_df) == [(rate, f"{rate:.3f}") for rate in rates]


def test_f1_intervals_are_deterministic_and_computed_from_counts(spark):
    counts_df = create_literal_df(
        spark,
        COUNTS_SCHEMA,
        [(0, 0, 0, 0), (0, 0, 0, 9), (10**11, 10**10, 10**10, 10**12)],
    )
    intervals = collect_rows(with_f1_interval(counts_df).select("low", "high"))
    assert intervals == collect_rows(with_f1_interval(counts_df).select("low", "high"))
    assert intervals[:2] == [(0, 0), (0, 0)]
    assert intervals[2][0] < 10 / 11 < intervals[2][1] < intervals[2][0] + 1e-4
