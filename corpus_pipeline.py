"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each stage's operator for how it handles null ids, texts and sources, duplicate rows
and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import jaccard, line_dedup, mixing, packing, quality
from mailsift.llm.queries import (
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_documents,
    with_checksum,
)
from mailsift.llm.tokenizing import tokenizer_path
from mailsift.session import resolve_output_dir
from mailsift.sources.versions import VersionedTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null, empty and very short texts."""
    return quality.filter_by_policy(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and recompute ``n_chars``. All rows are kept, even if empty."""
    deduped_df = line_dedup.drop_duplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(document.alias("document")).select("document.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are never clustered."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their id; texts without words are dropped."""
    return mixing.resample_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Return one row per segment, with its token ``ids``."""
    return with_checksum(
        packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage's result is written as Parquet under ``output`` (by default a new directory on shared storage) and read
    back by the next stage. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = resolve_output_dir(spark, output)
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        docs = (
            table.publish(stage(spark, docs, sf_dir))
            if table.latest() is None
            else table.read()
        )
    return docs
