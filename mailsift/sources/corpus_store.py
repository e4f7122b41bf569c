"""Corpus storage with change merging and incremental updates to the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.counts import CLASSES, count_features
from mailsift.operators.folds import with_fold_columns
from mailsift.operators.terms import to_documents
from mailsift.operators.vectors import to_examples
from mailsift.sources.keyed import KeyedTable, refresh_summary
from mailsift.sources.models import ModelSettings, get_model_versions
from mailsift.sources.versions import VersionedTable

# Any change takes precedence over the original file. Changes are ordered by timestamp, then by change ID.
_PRECEDENCE_ORDER = ("change_id IS NOT NULL", "modified_at", "change_id")


class CorpusStore:
    """Email files keyed by path. Deletes are kept as tombstones so late-arriving older writes cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(spark, path, ["file_path"], _PRECEDENCE_ORDER)

    def create(self, mail_files: DataFrame, expected_bytes: int) -> None:
        """Create the store from the original files if it does not exist."""
        columns = ("file_path", "mailbox_id", "modified_at", "contents")
        originals = mail_files.selectExpr(
            *columns, "bigint(NULL) AS change_id", "false AS is_removal"
        )
        self.table.create(originals, expected_bytes)

    def apply(self, changes: DataFrame) -> None:
        """Merge upserts and deletes, tolerating duplicate and out-of-order changes."""
        columns = (
            "file_path",
            "mailbox_id",
            "changed_at AS modified_at",
            "contents",
            "change_id",
            "is_removal",
        )
        self.table.merge(changes.selectExpr(*columns))

    def files(self) -> DataFrame:
        """Return the current files, each with the ``change_id`` of its latest write."""
        return self.table.read().filter("NOT is_removal").drop("is_removal")

    def refresh_model(self, path: str, settings: ModelSettings) -> VersionedTable:
        """Update the counts saved at ``path``, tokenising only the files that changed since they were saved.

        The result is equivalent to a full retrain. Settings that differ from the saved model's are rejected.
        """

        def compute_counts(df: DataFrame) -> DataFrame:
            files = with_fold_columns(df.filter("NOT is_removal")).select(
                "label", "contents"
            )
            return count_features(
                to_examples(to_documents(files, settings.stop_list), settings.hashings)
            )

        model = get_model_versions(self.spark, path, settings)
        refresh_summary(model, self.table, compute_counts, CLASSES)
        return model
