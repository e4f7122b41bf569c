"""Tests for distributed listing of folders too large for a single process. The emails are synthetic."""

import os

import pytest
from pyarrow import fs

from mailsift.plans import corpus
from mailsift.sources import file_tree, folders
from mailsift.sources.file_tree import FileTree
from mailsift.sources.folders import read_corpus
from mailsift.sources.versions import publish
from tests.compare import assert_rows_equal
from tests.test_experiments import write_files

INCLUDED_FILES = {
    "a/1 +%20": "\ufeffone\r\n",
    "a/spmsg.gz": "zwölf",
    "a/_k=v": " ",
    "é [b]/1 +%20": "\n",
}
IGNORED_FILES = {
    "loose": "x",
    "a/deep/x": "x",
    "a/empty": "",
    "a/.x": "x",
    "a/_x": "x",
    "a/x._COPYING_": "x",
    "_b/x": "x",
}


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "mail", {**INCLUDED_FILES, **IGNORED_FILES})


def test_reads_corpus_without_listing_files_on_driver(spark, root, monkeypatch):
    monkeypatch.setattr(file_tree, "PATHS_PER_BATCH", 2)
    monkeypatch.setattr(file_tree, "BYTES_PER_BATCH", 4)
    os.symlink(f"{root}/loose", f"{root}/a/link")
    os.symlink(f"{root}/gone", f"{root}/a/broken link")
    corpus_df = read_corpus(spark, root)
    assert corpus_df.inputFiles() == []
    assert_rows_equal(
        corpus_df.select("file_path", "contents"),
        [*INCLUDED_FILES.items(), ("a/link", "x")],
    )


def test_distributed_listing_supports_non_local_filesystem(
    spark, root, tmp_path, monkeypatch
):
    tree = FileTree(fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "mail")
    monkeypatch.setattr(FileTree, "at", lambda _: tree)
    assert_rows_equal(
        read_corpus(spark, root).select("file_path", "contents"), INCLUDED_FILES.items()
    )


def test_hadoop_only_filesystem_returns_same_rows(spark, root):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.folders.link./mail", f"file://{root}"
    )
    assert_rows_equal(
        read_corpus(spark, "viewfs://folders/mail").select("file_path", "contents"),
        INCLUDED_FILES.items(),
    )


def test_root_without_folds_returns_empty_corpus(spark, tmp_path):
    assert read_corpus(spark, str(tmp_path)).isEmpty()


def test_ingests_large_fold_in_parallel_without_listing_files_on_driver(
    spark, tmp_path, monkeypatch
):
    files = {f"only/{i}": f"mail {i}" for i in range(200)}
    input_files = []
    monkeypatch.setattr(folders, "FILES_PER_TASK", 20)
    monkeypatch.setattr(
        corpus,
        "publish",
        lambda df, *args: input_files.extend(df.inputFiles()) or publish(df, *args),
    )
    corpus_df = corpus.ingest_folders(
        spark, write_files(tmp_path / "mail", files), output=str(tmp_path)
    )
    assert input_files == []
    assert_rows_equal(
        corpus_df, [(*path.split("/"), 0, text) for path, text in files.items()]
    )
    assert len(list(tmp_path.glob("corpus/*/fold=only/part-*"))) == 10
