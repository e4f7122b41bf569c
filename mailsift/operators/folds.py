"""Folds: the corpus directories used to split the data for training, validation and testing.

A fold exists if it contains at least one file, even one without terms. Folds are sorted by name in byte order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.paths import (
    SPAM_MARKER,
    extract_fold,
    is_valid_fold_path,
    extract_label,
    extract_file_name,
)
from mailsift.operators.bounded import collect_if_small
from mailsift.operators.ordering import with_position

MIN_FOLDS = 3
MAX_LISTED_FOLDS = 100_000


def with_fold_columns(files: DataFrame, spam_marker: str = SPAM_MARKER) -> DataFrame:
    """Filter to rows whose ``file_path`` matches ``fold/name``, and add ``fold``, ``name`` and ``label``."""
    return files.filter(is_valid_fold_path("file_path")).withColumns(
        {
            "fold": extract_fold("file_path"),
            "name": extract_file_name("file_path"),
            "label": extract_label("file_path", spam_marker),
        }
    )


def split_train_test(df: DataFrame, test_fold: Any) -> tuple[DataFrame, DataFrame]:
    """Split the rows into ``(train, test)``, holding out ``test_fold``."""
    is_test = F.col("fold") == F.lit(test_fold)
    return df.filter(~is_test), df.filter(is_test)


def index_folds(folds: DataFrame) -> DataFrame:
    """Add a zero-based ``fold_idx`` to the distinct ``folds``."""
    return with_position(folds, "fold", "fold_idx").selectExpr(
        "fold", "int(fold_idx) AS fold_idx"
    )


def get_fold_by_index(folds: DataFrame, index: int) -> Any:
    """Return the fold at ``index`` among the sorted distinct ``folds``. Raises ValueError if it is out of range."""
    row = folds.orderBy("fold").offset(index).first() if index >= 0 else None
    if row is None:
        raise ValueError(
            f"test index {index} is out of range: there are {folds.count()} folds"
        )
    return row.fold


@dataclass(frozen=True)
class FoldLayout:
    """Fold metadata needed to plan an experiment."""

    n_folds: int
    test_fold: Any
    has_test_fold: bool
    last_validation_fold: Any

    @classmethod
    def of(cls, folds: DataFrame, test_fold: Any = None) -> FoldLayout:
        """Compute the layout from the distinct ``folds``."""
        is_test = F.col("fold").eqNullSafe(F.lit(test_fold))
        max_non_test = F.max(F.when(~is_test, F.col("fold")))
        n_folds, has_test_fold, last_validation_fold = folds.agg(
            F.count("fold"), F.bool_or(is_test), max_non_test
        ).first()
        return cls(n_folds, test_fold, bool(has_test_fold), last_validation_fold)

    def require_enough_folds(self) -> None:
        """Raise ValueError if there are too few folds for training, validation and testing."""
        if self.n_folds < MIN_FOLDS:
            raise ValueError(
                f"need at least {MIN_FOLDS} folds to train, validate and test, found {self.n_folds}"
            )

    def require_test_fold(self) -> None:
        if not self.has_test_fold:
            raise ValueError(f"unknown test fold {self.test_fold!r}")


def list_folds(folds: DataFrame) -> list:
    """Collect the distinct ``folds`` into a sorted list, for jobs that iterate over them on the driver."""
    rows = collect_if_small(folds, MAX_LISTED_FOLDS)
    if rows is None:
        raise ValueError(
            f"this job takes a step per fold, and cannot be run on more than {MAX_LISTED_FOLDS} folds"
        )
    return sorted(row.fold for row in rows)
