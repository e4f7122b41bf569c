"""Extract metadata from email file paths. A valid path has the form ``fold/name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAM_MARKER = "spmsg"


def is_valid_fold_path(path: Column | str) -> Column:
    """Return whether the path has exactly one slash, meaning the file is directly inside a fold directory."""
    return F.regexp_count(path, F.lit("/")) == 1


def extract_fold(path: Column | str) -> Column:
    """Return the part of the path before the first slash."""
    return F.substring_index(path, "/", 1)


def extract_file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def extract_label(path: Column | str, marker: str = SPAM_MARKER) -> Column:
    """Return 1 (spam) if the file name contains ``marker``, else 0 (ham). Directory names are ignored."""
    return F.contains(extract_file_name(path), F.lit(marker)).cast("int")
