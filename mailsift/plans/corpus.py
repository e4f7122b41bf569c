"""Jobs that load, validate, split and update the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.paths import (
    SPAM_MARKER,
    is_valid_fold_path,
    extract_label,
    extract_file_name,
)
from mailsift.operators.bounded import create_single_column_df
from mailsift.operators.counts import (
    empty_term_counts,
    pool_counts,
    training_set_sizes,
    out_of_fold_sizes,
    count_features,
)
from mailsift.operators.folds import (
    FoldLayout,
    get_fold_by_index,
    split_train_test,
    index_folds,
)
from mailsift.operators.joins import join_lookup
from mailsift.operators.terms import drop_stop_words
from mailsift.operators.validation import ALL_FOLDS
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.corpus_store import CorpusStore
from mailsift.sources.folders import read_corpus
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData
from mailsift.sources.versions import publish

_SPLIT_SIZE_EXPRS = (
    "zeroifnull(spam_docs + ham_docs) AS n_docs",
    "zeroifnull(spam_docs) AS n_spam",
    "zeroifnull(spam_total + ham_total) AS occurrences",
    "n_features AS distinct_terms",
)


def ingest_folders(
    spark: SparkSession, root: str, *, output: str | None = None
) -> DataFrame:
    """Load directories of email files into a table partitioned by fold, with each file's name, label and contents."""
    corpus = publish(
        read_corpus(spark, root),
        f"{resolve_output_dir(spark, output)}/corpus",
        ["fold"],
    )
    return corpus.select("fold", "name", "label", "contents")


def scan_corpus_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its name, its label and the index that experiments use to refer to its fold."""
    data = MailData(spark, data_dir)
    files = join_lookup(data.files(), index_folds(data.folds()), ["fold"])
    return files.select("file_path", "fold", "fold_idx", "name", "label")


def document_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from every file path, regardless of directory."""
    return (
        MailData(spark, data_dir)
        .table("mail_files")
        .select("file_path", extract_file_name("file_path").alias("name"))
    )


def label_from_name(
    spark: SparkSession, data_dir: str, *, marker: str = SPAM_MARKER
) -> DataFrame:
    """Label every file by whether its name contains the spam marker, regardless of directory."""
    files = MailData(spark, data_dir).table("mail_files")
    return files.select("file_path", extract_label("file_path", marker).alias("label"))


def corpus_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Quarantine the files that training would silently drop, each with the first reason that applies."""
    data = MailData(spark, data_dir, stop_file)
    files = drop_stop_words(data.texts("mail_files"), data.stop_list).withColumn(
        "placed", is_valid_fold_path("file_path")
    )
    reason_expr = """
        CASE WHEN NOT placed THEN array('misplaced')
             WHEN contents IS NULL OR contents = '' THEN array('no_text')
             WHEN size(terms) > 0 THEN array()
             WHEN dropped_tokens + dropped_terms = 0 THEN array('no_token')
             ELSE array('only_stop_words')
        END
    """
    invalid_files = files.selectExpr(
        "file_path", f"explode({reason_expr}) AS reason", "contents"
    )
    return publish(
        invalid_files, f"{resolve_output_dir(spark, output)}/quarantine"
    ).select("file_path", "reason")


def corpus_stats(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Count documents, spam, term occurrences and distinct terms, per fold and for the whole corpus."""
    counts = count_features(MailData(spark, data_dir, stop_file).documents(), "fold")
    rollup_input = counts.withColumn("fold", F.expr("explode(array(fold, NULL))"))
    sizes = training_set_sizes(
        pool_counts(rollup_input).unionByName(
            empty_term_counts(create_single_column_df(spark, "fold string", [None]))
        )
    )
    return sizes.selectExpr(
        "IF(fold IS NULL, 'corpus', 'fold') AS scope",
        f"coalesce(fold, '{ALL_FOLDS}') AS fold",
        *_SPLIT_SIZE_EXPRS,
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_index: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write the fold at ``test_index`` as the test set and the rest as the training set, and list the files in both."""
    data = MailData(spark, data_dir)
    files = data.files().select("file_path", "fold", "label", "contents")
    output_dir = resolve_output_dir(spark, output)
    train_df, test_df = (
        publish(split_df, f"{output_dir}/{role}").withColumn("role", F.lit(role))
        for role, split_df in zip(
            ("train", "test"),
            split_train_test(files, get_fold_by_index(data.folds(), test_index)),
        )
    )
    return train_df.unionByName(test_df).selectExpr(
        "file_path",
        "fold",
        "role",
        "label",
        "bigint(octet_length(contents)) AS n_bytes",
    )


def leave_one_fold_out(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Report the size and class balance of the training, validation and test sets in each cross-validation split."""
    data = MailData(spark, data_dir, stop_file)
    FoldLayout.of(data.folds()).require_enough_folds()
    counts = materialize(
        count_features(data.documents(), "fold").unionByName(
            empty_term_counts(data.folds())
        )
    )
    cv_counts, test_counts = split_train_test(counts, test_fold)
    validation_sizes = training_set_sizes(cv_counts)
    split_sizes = (
        validation_sizes.withColumn("role", F.lit("validation"))
        .unionByName(out_of_fold_sizes(cv_counts).withColumn("role", F.lit("train")))
        .unionByName(
            join_lookup(
                validation_sizes.selectExpr("fold", "'test' AS role"),
                training_set_sizes(test_counts.drop("fold")),
                [],
            )
        )
    )
    return split_sizes.selectExpr("fold AS validation_fold", "role", *_SPLIT_SIZE_EXPRS)


def merge_file_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge file inserts, updates, label changes and deletes into the stored corpus."""
    data = MailData(spark, data_dir)
    store = CorpusStore(spark, f"{resolve_output_dir(spark, output)}/corpus_store")
    store.create(data.table("mail_files"), data.size("mail_files"))
    store.apply(data.table("file_changes"))
    return store.files()
