"""Decision threshold selection and probability calibration using out-of-fold margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.thresholds import (
    area_under_curve,
    fit_isotonic_calibration,
    cutoff_curve,
    thresholds_for_fp_budgets,
)
from mailsift.operators.vectors import WIDTHS, create_widths_df
from mailsift.plans.cross_validation import out_of_fold_predictions
from mailsift.sources.tables import STOP_FILE, TEST_FOLD


def threshold_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = 1000,
    width: int = 10000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute true and false positives at each margin threshold, in steps of ``1/resolution``."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=[width], test_fold=test_fold, stop_file=stop_file
    )
    return cutoff_curve(predictions, resolution)


def roc_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute the area under the ROC curve for each hash width."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=widths, test_fold=test_fold, stop_file=stop_file
    )
    auc_df = area_under_curve(predictions, "width")
    return (
        create_widths_df(spark, widths)
        .join(auc_df, "width", "left")
        .fillna(0, ["n_spam", "n_ham"])
    )


def threshold_for_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    budgets: Sequence[int] = (1, 10, 50),
    width: int = 10000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Find the threshold that maximises spam recall within each budget of false positives per 1,000 ham emails."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=[width], test_fold=test_fold, stop_file=stop_file
    )
    return thresholds_for_fp_budgets(predictions, budgets)


def calibrate_margins(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: int = 10,
    width: int = 10000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Fit an isotonic calibration from margin to spam probability, using margin bins of size ``1/resolution``."""
    predictions = out_of_fold_predictions(
        spark, data_dir, widths=[width], test_fold=test_fold, stop_file=stop_file
    )
    return fit_isotonic_calibration(predictions, resolution)
