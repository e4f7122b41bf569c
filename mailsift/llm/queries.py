"""Jobs that run the operators on a data directory containing the ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (
    fingerprints,
    language,
    line_dedup,
    mixing,
    packing,
    quality,
    token_counts,
    toxicity,
)
from mailsift.llm.columns import text_or_empty
from mailsift.llm.jaccard import JaccardJoin
from mailsift.llm.substring_dedup import drop_duplicate_substrings
from mailsift.llm.tokenizing import tokenizer_path
from mailsift.operators.joins import semi_join
from mailsift.session import materialize
from mailsift.sources.filesystem import Location, literal_glob
from mailsift.sources.tables import MIN_SPLIT_BYTES

TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (3, 1, 2)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{literal_glob(str(data_dir))}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the table is too small to keep half of them busy."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, f"{data_dir}/documents.parquet").size()
        < MIN_SPLIT_BYTES * n_cores / 2
    )
    return docs.repartition(n_cores) if is_small else docs


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    config: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> DataFrame:
    """Score every document for toxicity with a model trained on the two thirds that are not ``held_out``.

    Training is positive-unlabelled: labels supply the positive examples and the class prior, and no document is
    treated as a known negative. Null labels and labels without an id are ignored. A document with multiple labels is
    toxic if any of them is positive.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .dropna(subset=["doc_id", "toxic"])
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    prior = doc_labels.select(F.avg("toxic")).first()[0] or 0.0

    # Apply the cap on positive examples to their ids, so the texts can be looked up without a shuffle.
    positive_ids = (
        doc_labels.filter("toxic = 1")
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_toxic)
    )
    unlabelled = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .filter(~held_out)
    )
    model = toxicity.fit(
        semi_join(unlabelled, materialize(positive_ids)), unlabelled, prior, config
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the ``TOKEN_LIMIT`` context length."""
    docs = read_documents(spark, data_dir)
    docs_with_counts = token_counts.with_token_counts(
        docs, tokenizer_file or tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return docs_with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 75% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using dictionaries fitted on the three quarters that are not ``held_out``.

    ``lang_pred`` is the closest language. ``lang_accepted`` is the same, or ``und`` where the margin is too narrow.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = language.with_language(
        docs.select("doc_id", "text"), language.fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.withColumn("held_out", held_out).selectExpr(
        "doc_id",
        "held_out",
        "closest AS lang_pred",
        "score",
        "margin",
        "language AS lang_accepted",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return per-document line counts and a digest of the remaining text."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint, to be stored and compared against later crawls."""
    signatures = fingerprints.with_signature(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return signatures.select(
        "doc_id", fingerprints.signature_to_hex(F.col("signature")).alias("fingerprint")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a mix of 150% of the corpus, with source weights cycling 3, 1, 2."""
    weights = mixing.assign_cyclic_weights(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return mixing.plan_copies(read_documents(spark, data_dir), weights).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-byte substrings seen in earlier documents; return byte counts and a digest of the remaining text."""
    return drop_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and current policies."""
    metrics = quality.compute_quality_metrics(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_flags = (~quality.passes_policy(quality.BASE_POLICY)).alias(
        "base_failed"
    ), quality.passes_policy().alias("kept")
    return metrics.select(
        *leading_cols, *policy_flags, *metrics.drop(*leading_cols).columns
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by disabling or enabling each rule under each policy."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_documents(spark, data_dir).select("text"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    return with_checksum(
        packing.pack_documents(
            docs, tokenizer_file or tokenizer_path(PACKING_TOKENIZER)
        )
    ).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "`offset`",
        "copy",
        "ids",
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
