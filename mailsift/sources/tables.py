"""Input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.changes import latest_per_key, deduplicate_by_key
from mailsift.operators.folds import split_train_test, with_fold_columns
from mailsift.operators.terms import (
    StopList,
    build_stop_list,
    to_documents,
    to_documents_by_stop_list,
)
from mailsift.sources.filesystem import Location, literal_glob

STOP_FILE = "basic"
WIDE_STOP_FILE = "wide"
TEST_FOLD = "set1"

# By default, Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 2**20

# Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
SCHEMAS = {
    "mail_files": "file_path string, mailbox_id bigint, modified_at timestamp_ntz, contents string",
    "file_changes": (
        "change_id bigint, file_path string, is_removal boolean, mailbox_id bigint, changed_at timestamp_ntz, "
        "contents string"
    ),
    "inbox_mail": (
        "message_id bigint, mailbox_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, contents string"
    ),
    "user_reports": "report_id bigint, message_id bigint, reported_at timestamp_ntz, is_spam boolean",
    "stop_lines": "stop_file string, line_no bigint, line_text string",
    "word_list": "entry_no bigint, word string",
    "run_requests": "request_id bigint, stop_file string, test_index int, feature_mode string, width int",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

log = logging.getLogger(__name__)


class MailData:
    """Reader for the tables in a data directory, preprocessed with one of its stop files (None for no stop words).

    An unknown stop file or test fold raises ValueError, except for the defaults, which are allowed to be missing.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, stop_file: str | None = STOP_FILE
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.stop_file = stop_file

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{literal_glob(self.data_dir)}/{name}.parquet"
        )

    def size(self, name: str) -> int:
        """Return the table's storage size in bytes."""
        return Location(self.spark, f"{self.data_dir}/{name}.parquet").size()

    def texts(self, name: str) -> DataFrame:
        """Read a table for tokenisation, repartitioning across all cores if it is too small to use half of them."""
        df = self.table(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if self.size(name) < MIN_SPLIT_BYTES * num_cores / 2
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        return reader.parquet(f"{literal_glob(self.data_dir)}/{{{name}.parquet}}")

    @cached_property
    def stop_list(self) -> StopList:
        if self.stop_file is None:
            return frozenset()
        stop_words = build_stop_list(
            self.table("stop_lines").filter(F.col("stop_file") == self.stop_file)
        )
        if stop_words == frozenset():
            if self.stop_file not in (STOP_FILE, WIDE_STOP_FILE):
                raise ValueError(f"unknown stop file {self.stop_file!r}")
            log.warning(
                "stop file %r has no lines, so no words are dropped", self.stop_file
            )
        return stop_words

    def files(self) -> DataFrame:
        """Return the mail files directly under a fold directory, with ``fold``, ``name`` and ``label`` columns."""
        return with_fold_columns(self.table("mail_files"))

    def folds(self) -> DataFrame:
        """Return the distinct folds, reading only the file paths."""
        return self.files().select("fold").distinct()

    def documents(self, *extra_cols: str) -> DataFrame:
        """Return the labelled corpus: ``file_path``, ``fold``, ``label``, any ``extra_cols``, and ``terms``."""
        return to_documents(self._labelled_texts(*extra_cols), self.stop_list)

    def documents_by_stop_file(self, stop_files: Sequence[str | None]) -> DataFrame:
        """Return the labelled corpus for each stop file, with the file's index in the ``stop_list`` column."""
        stop_lists = [
            MailData(self.spark, self.data_dir, stop_file).stop_list
            for stop_file in stop_files
        ]
        return to_documents_by_stop_list(self._labelled_texts(), stop_lists)

    def split(self, test_fold: str, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
        """Split the documents into training and test sets, holding out ``test_fold``."""
        # Unlike a filter on the fold column, this predicate is pushed down, so Parquet skips other folds' row groups.
        in_test_fold = F.startswith("file_path", F.lit(f"{test_fold}/"))
        if test_fold != TEST_FOLD and self.files().filter(in_test_fold).isEmpty():
            raise ValueError(f"unknown test fold {test_fold!r}")
        train_df, test_df = split_train_test(self.documents(*extra_cols), test_fold)
        return train_df, test_df.filter(in_test_fold)

    def training(self, test_fold: str, *extra_cols: str) -> DataFrame:
        """Return the documents outside the test fold."""
        return self.split(test_fold, *extra_cols)[0]

    def messages(self) -> DataFrame:
        """Return incoming mail that has terms, including duplicates: ``message_id``, ``day`` received and ``terms``."""
        messages = self.texts("inbox_mail").selectExpr(
            "message_id", "date(received_at) AS day", "contents"
        )
        return to_documents(messages, self.stop_list)

    def reported_messages(self) -> DataFrame:
        """Return reported mail as a second corpus: ``message_id``, ``label`` from the latest report, and ``terms``."""
        labelled_reports = self.table("user_reports").filter("is_spam IS NOT NULL")
        latest_reports = latest_per_key(
            labelled_reports, ["message_id"], ["reported_at", "report_id"]
        )
        messages = deduplicate_by_key(
            self.table("inbox_mail").select("message_id", "contents"), "message_id"
        )
        labelled_messages = messages.join(
            latest_reports.selectExpr("message_id", "int(is_spam) AS label"),
            "message_id",
        )
        return to_documents(labelled_messages, self.stop_list)

    def _labelled_texts(self, *extra_cols: str) -> DataFrame:
        return with_fold_columns(self.texts("mail_files")).select(
            "file_path", "fold", "label", *extra_cols, "contents"
        )
