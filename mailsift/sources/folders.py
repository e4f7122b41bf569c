"""Readers for a corpus laid out as ``<root>/<fold>/<file>``, with one email per file.

Following Spark's convention, files and directories whose names start with ``.`` or ``_`` are ignored, as are
in-progress uploads, whose names end in ``._COPYING_``.
"""

from __future__ import annotations

import logging

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.bounded import create_single_column_df
from mailsift.operators.folds import with_fold_columns
from mailsift.operators.terms import StopList, build_stop_list
from mailsift.session import materialize
from mailsift.sources.file_tree import FileTree
from mailsift.sources.filesystem import Location, literal_glob

BYTES_PER_TASK = 16 * 2**20
FILES_PER_TASK = 25_000

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    # Skip local checksum lookups, which fail on file names that contain a colon (common for email files).
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

log = logging.getLogger(__name__)


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read each non-empty file directly in a fold as ``file_path``, ``contents``, ``fold``, ``name`` and ``label``.

    Invalid UTF-8 is replaced with U+FFFD. Files are listed on executors unless PyArrow cannot access the root.
    """
    root = _require_location(spark, root).qualified()
    tree = FileTree.at(root)
    files = (
        _read_with_driver_listing(spark, root)
        if tree is None
        else _read_with_distributed_listing(spark, tree)
    )
    decode_exprs = (
        "make_valid_utf8(string(path)) AS file_path",
        "make_valid_utf8(string(content)) AS contents",
    )
    return with_fold_columns(files.selectExpr(*decode_exprs))


def read_folds(spark: SparkSession, root: str) -> DataFrame:
    """Return one ``fold`` row per immediate subdirectory of the root, including empty ones."""
    names = _require_location(spark, root).folders()
    return create_single_column_df(
        spark,
        "fold string",
        [name for name in names if not name.startswith((".", "_"))],
    )


def read_stop_list(spark: SparkSession, path: str | None) -> StopList:
    """Read stop words from a text file, or return an empty set if ``path`` is None."""
    if path is None:
        return frozenset()
    return build_stop_list(
        spark.read.text(literal_glob(_require_location(spark, path).qualified())).toDF(
            "line_text"
        )
    )


def _read_with_distributed_listing(spark: SparkSession, tree: FileTree) -> DataFrame:
    """Return the relative ``path`` and ``content`` of non-empty files in the root's immediate subdirectories."""
    parallelism = spark.sparkContext.defaultParallelism
    folds = tree.children(
        create_single_column_df(spark, "path binary", [b""]), FileType.Directory
    )
    paths = materialize(tree.children(folds.repartition(parallelism), FileType.File))
    # Range partitioning splits a large fold across tasks while limiting the number of folds each task writes.
    partitioned_paths = paths.repartitionByRange(
        max(parallelism, paths.count() // FILES_PER_TASK), "path"
    )
    return tree.read(partitioned_paths).filter("length(content) > 0")


def _read_with_driver_listing(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``path`` and ``content`` of non-empty files at any depth under the root."""
    log.warning(
        "PyArrow cannot reach %s, so the driver has to hold the list of all its files",
        root,
    )
    # Unlike the text source, binaryFile returns unescaped paths and does not infer compression from the extension.
    files = (
        spark.read.format("binaryFile")
        .options(**_READ_OPTIONS)
        .load(literal_glob(root))
    )
    # Spark estimates each file's open cost in megabytes, so without coalescing a task reads only a few dozen emails.
    total_bytes = int(files._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    relative_path_expr = f"substring(path, {len(root.rstrip('/')) + 2}) AS path"
    return (
        files.filter("length > 0")
        .selectExpr(relative_path_expr, "content")
        .coalesce(n_partitions)
    )


def _require_location(spark: SparkSession, path: str) -> Location:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    return location
