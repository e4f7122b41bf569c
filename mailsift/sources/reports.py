"""Append-only reports. A report is a directory to which each run adds one file without modifying existing files.

Each run produces only a few rows per fold and width, so its output is written by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.sources.filesystem import literal_glob, new_run_dir

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def append_rows(
    df: DataFrame, report_dir: str, order_by: Sequence[Column | str]
) -> str:
    """Append rows, with a header, to a TSV report and return this run's output directory."""
    run_dir = new_run_dir(report_dir)
    _to_single_sorted_partition(df, order_by).write.options(**_TSV_OPTIONS).csv(run_dir)
    return run_dir


def read_rows(
    spark: SparkSession, report_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a TSV report, or a single run's directory, skipping the headers."""
    reader = spark.read.schema(schema).options(
        **_TSV_OPTIONS, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    # The CSV reader parses empty strings as null, but reports never contain null strings.
    return reader.csv(literal_glob(report_dir)).fillna("")


def append_text(
    df: DataFrame, report_dir: str, text_col: str, order_by: Sequence[Column | str]
) -> str:
    """Append newline-terminated ``text_col`` values to a text report and return this run's output directory."""
    run_dir = new_run_dir(report_dir)
    _to_single_sorted_partition(df, order_by).select(text_col).write.text(run_dir)
    return run_dir


def read_paragraphs(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read a text report, or a single run's directory, into a ``text`` column, splitting rows on blank lines."""
    return spark.read.text(
        literal_glob(report_dir), lineSep="\n\n", recursiveFileLookup=True
    ).toDF("text")


def _to_single_sorted_partition(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return df.repartition(1).sortWithinPartitions(*order_by)
