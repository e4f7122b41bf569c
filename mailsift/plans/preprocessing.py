"""Standalone jobs for each preprocessing step, from raw text to bags of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import normalize_token
from mailsift.operators.folds import with_fold_columns
from mailsift.operators.terms import (
    count_terms,
    drop_stop_words,
    split_stop_lines,
    to_bags,
    explode_tokens,
)
from mailsift.session import resolve_output_dir
from mailsift.sources.tables import STOP_FILE, MailData
from mailsift.sources.versions import publish


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct words in each stop-word file with their occurrence counts."""
    words = split_stop_lines(MailData(spark, data_dir).table("stop_lines"))
    return words.groupBy("stop_file", "word").agg(F.count("*").alias("mentions"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each email into tokens with their positions and normalised terms. Stop words are not removed."""
    files = with_fold_columns(MailData(spark, data_dir).texts("mail_files"))
    return explode_tokens(files.select("file_path", "contents"))


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token in the corpus to its normalised term, to show which tokens are merged."""
    token_counts = (
        tokenize(spark, data_dir)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    return token_counts.select(
        "token", normalize_token("token").alias("term"), "occurrences"
    )


def remove_stopwords(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = "wide"
) -> DataFrame:
    """Return each email's remaining terms and the number of stop words removed before and after normalisation."""
    data = MailData(spark, data_dir, stop_file)
    filtered_df = drop_stop_words(
        with_fold_columns(data.texts("mail_files")), data.stop_list
    )
    return filtered_df.select("file_path", "dropped_tokens", "dropped_terms", "terms")


def term_counts(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Count the occurrences of each term in each email."""
    return count_terms(MailData(spark, data_dir, stop_file).documents()).select(
        "file_path", "term", "cnt"
    )


def preprocess_corpus(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Return each usable email's fold, label and terms in document order. This is the input to all training."""
    return MailData(spark, data_dir, stop_file).documents()


def bag_of_words(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Write one labelled bag of words per email to a table partitioned by fold."""
    bags = to_bags(MailData(spark, data_dir, stop_file).documents())
    return publish(bags, f"{resolve_output_dir(spark, output)}/bags", ["fold"])
