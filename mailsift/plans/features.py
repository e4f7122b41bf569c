"""Build, store and combine hashed features, and analyse hash collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.hashing import term_sign
from mailsift.operators.counts import unpivot_by_label, pool_counts, count_features
from mailsift.operators.folds import with_fold_columns
from mailsift.operators.joins import join_lookup
from mailsift.operators.learners import to_ml_examples
from mailsift.operators.lexicon import build_vocabulary
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.term_ranking import top_terms_per_bucket
from mailsift.operators.terms import to_documents
from mailsift.operators.vectors import (
    WIDTHS,
    to_dense_values,
    hashed,
    signed,
    to_vectors,
    unsigned,
    explode_vectors,
    vector_total,
    create_widths_df,
    with_hash_buckets,
)
from mailsift.session import materialize, resolve_output_dir
from mailsift.sources.tables import STOP_FILE, TEST_FOLD, MailData
from mailsift.sources.versions import publish


def term_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Return each term's hash sign and bucket at each width, so features can be traced back to terms."""
    return with_hash_buckets(
        build_vocabulary(MailData(spark, data_dir, stop_file).documents()).select(
            "term"
        ),
        widths,
    )


def term_signs(
    spark: SparkSession, data_dir: str, *, stop_file: str | None = STOP_FILE
) -> DataFrame:
    """Return each term's hash sign and occurrence count, to check the sign balance across the corpus."""
    terms = build_vocabulary(MailData(spark, data_dir, stop_file).documents())
    return terms.select("term", term_sign("term").alias("sign"), "occurrences")


def hash_vectors_unsigned(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 1000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Apply unsigned feature hashing to each email, summing the counts of colliding terms."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).documents(), unsigned(width)
    )
    return explode_vectors(vectors).select("file_path", "feature", "value")


def hash_vectors_signed(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 1000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Apply signed feature hashing to each email, so colliding terms can cancel out."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).documents(), signed(width)
    )
    return explode_vectors(vectors).select("file_path", "feature", "value")


def labelled_hash_features(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 100,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Build labelled dense vectors for each email in both signed and unsigned mode."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).documents(),
        signed(width) + unsigned(width),
    )
    mode = F.expr("IF(signed, 'signed', 'unsigned') AS mode")
    return vectors.select("file_path", mode, "label", to_dense_values().alias("vector"))


def multi_width_features(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "signed",
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Write each email's hashed vector at each width for reuse in training, partitioned by width and fold."""
    vectors = to_vectors(
        MailData(spark, data_dir, stop_file).documents(), hashed(mode, *widths)
    )
    # Rebalance to avoid one small file per task, width and fold. Large folds are still split across tasks.
    vectors = vectors.hint("rebalance", F.col("width"), F.col("fold"))
    return publish(
        vectors, f"{resolve_output_dir(spark, output)}/vectors", ["width", "fold"]
    ).selectExpr(
        "file_path",
        "width",
        "fold",
        "label",
        "features",
        "CAST(counts AS array<bigint>) AS counts",
    )


def ml_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 10000,
    test_fold: str = TEST_FOLD,
    stop_file: str | None = STOP_FILE,
    output: str | None = None,
) -> DataFrame:
    """Write training and test examples in the format ``pyspark.ml`` estimators expect, and return their union."""
    output_dir = resolve_output_dir(spark, output)

    def write_split(documents: DataFrame, split_name: str) -> DataFrame:
        examples = to_ml_examples(to_vectors(documents, signed(width))).select(
            "file_path", "label", "features"
        )
        return publish(examples, f"{output_dir}/{split_name}").withColumn(
            "role", F.lit(split_name)
        )

    train_df, test_df = MailData(spark, data_dir, stop_file).split(test_fold)
    return (
        write_split(train_df, "train")
        .unionByName(write_split(test_df, "test"))
        .withColumn("vector", F.unwrap_udt("features"))
        .selectExpr(
            "file_path",
            "role",
            "label",
            "vector.size",
            "vector.indices AS features",
            "vector.values AS weights",
        )
    )


def hash_collisions(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Compute collision statistics for each width, including the occurrences cancelled by signed hashing."""
    documents = materialize(
        MailData(spark, data_dir, stop_file).documents().select("terms")
    )
    bucket_stats = (
        with_hash_buckets(build_vocabulary(documents), widths)
        .groupBy("width", "feature")
        .agg(F.expr("count(*) AS terms"), F.expr("sum(occurrences) AS occurrences"))
        .groupBy("width")
        .agg(
            F.expr("sum(terms) AS distinct_terms"),
            F.expr("count(*) AS used_buckets"),
            F.expr("sum(IF(terms > 1, terms, 0)) AS colliding_terms"),
            F.expr("max(terms) AS largest_bucket"),
            F.expr("sum(occurrences) AS occurrences"),
        )
    )
    signed_totals = (
        to_vectors(documents, signed(*widths))
        .groupBy("width")
        .agg(F.sum(vector_total()).alias("kept"))
    )
    collision_stats = bucket_stats.join(signed_totals, "width").selectExpr(
        "* EXCEPT (kept)", "occurrences - kept AS cancelled"
    )
    return (
        create_widths_df(spark, widths).join(collision_stats, "width", "left").fillna(0)
    )


def explain_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    terms_per_bucket: int = 3,
    width: int = 10000,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Train a hashed model on the full corpus and return each used bucket's weight and most frequent terms."""
    documents = materialize(
        MailData(spark, data_dir, stop_file).documents().select("label", "terms")
    )
    weights = (
        NaiveBayes.train(to_vectors(documents, signed(width)))
        .weights()
        .select("feature", "weight")
    )
    top_terms = top_terms_per_bucket(
        with_hash_buckets(build_vocabulary(documents), [width]), terms_per_bucket
    )
    return join_lookup(materialize(top_terms), weights, ["feature"]).select(
        "feature", "rank", "term", "occurrences", "weight"
    )


def union_by_config(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus_widths: Sequence[int] = (100, 300),
    change_widths: Sequence[int] = (300, 1000),
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Union the corpus vectors with those of later file writes, and aggregate by width, fold and label.

    Rows are not upserted or deduplicated, and widths present in only one input are retained.
    """
    data = MailData(spark, data_dir, stop_file)
    file_writes = with_fold_columns(data.texts("file_changes").filter("NOT is_removal"))
    changed_docs = to_documents(
        file_writes.select("file_path", "fold", "label", "contents"), data.stop_list
    )
    return (
        to_vectors(data.documents(), signed(*corpus_widths))
        .unionByName(to_vectors(changed_docs, signed(*change_widths)))
        .groupBy("width", "fold", "label")
        .agg(
            F.count("*").alias("examples"),
            F.count_distinct("file_path").alias("distinct_paths"),
            F.sum(vector_total()).alias("value_sum"),
        )
    )


def union_all_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = WIDTHS,
    stop_file: str | None = STOP_FILE,
) -> DataFrame:
    """Train a final model on the union of all folds and return its per-class totals at each width."""
    counts = materialize(
        count_features(
            to_vectors(
                MailData(spark, data_dir, stop_file).documents(), signed(*widths)
            ),
            "fold",
        )
    )
    folds_per_class = (
        unpivot_by_label(counts.filter("feature IS NULL"))
        .groupBy("width", "label")
        .agg(F.expr("count_if(feature_sum > 0) AS n_folds"))
    )
    return (
        NaiveBayes.from_counts(pool_counts(counts, "fold"))
        .parameters()
        .groupBy("width", "label", "n_docs", "log_prior")
        .agg(
            F.expr("sum(feature_sum) AS total"),
            F.expr("count_if(feature_sum > 0) AS used_features"),
        )
        .join(folds_per_class, ["width", "label"])
        .select(
            "width", "label", "n_folds", "n_docs", "total", "used_features", "log_prior"
        )
    )
