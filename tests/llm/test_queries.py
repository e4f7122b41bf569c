"""End-to-end tests that run the jobs and the pipeline on Parquet input tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailsift.llm import queries
from mailsift.sources.versions import read_published
from mailsift.specification import load_job_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents():
    """Return (doc_id, text) rows for the test corpus.

    In order: clean texts with a shared footer, two reflowed near duplicates, deliberately corrupted texts, edge cases.
    """
    clean_texts = [
        f"{generate_text(seed, 150)}\nall rights reserved" for seed in range(24)
    ]
    near_duplicates = [
        apply_random_edits(text, 0, 1).replace("\n", " ") for text in clean_texts[:2]
    ]
    return list(
        enumerate(
            [
                *clean_texts,
                *near_duplicates,
                clean_texts[2].upper(),
                clean_texts[3].replace(" ", " | "),
                *EDGE_CASE_TEXTS,
            ]
        )
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (
            doc_id,
            text,
            ["a", None][doc_id % 2],
            ["x", "y", None][doc_id % 3],
            len(text or ""),
        )
        for doc_id, text in documents()
    ]
    column_names = [column.split()[0] for column in SCHEMA.split(",")]
    pq.write_table(
        pa.table(list(zip(*rows)), column_names), data_dir / "documents.parquet"
    )
    return str(data_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", [queries.repeated_lines, queries.near_duplicate_groups])
def test_jobs_match_reference_sql(spark, sample_data, job):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'")
        result = job(spark, sample_data)
        expected = conn.sql(load_job_sql(job))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_substring_digests(spark, data):
    reference_pairs = zip(documents(), brute_force.deduplicate_substrings(documents()))
    doc_stats = [
        (doc_id, len((text or "").encode()), spans, kept_bytes)
        for (doc_id, text), (_, spans, kept_bytes) in reference_pairs
    ]
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in doc_stats
    ]
    assert_same_rows(queries.repeated_substrings(spark, data), expected)


def test_fingerprints_match_only_for_identical_word_sequences(spark, data):
    fingerprints = dict(queries.document_fingerprints(spark, data).collect())
    pairs = {
        (tuple(brute_force.words(text)), fingerprints[doc_id])
        for doc_id, text in documents()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(fingerprints.values()))


def test_quality_filter_results(spark, data):
    result = queries.quality_ledger(spark, data).select("doc_id", "base_failed", "kept")
    assert_same_rows(
        result, [(doc_id, doc_id >= 28, doc_id < 26) for doc_id, _ in documents()]
    )
    assert {
        row.n_kept
        for row in queries.quality_ablations(spark, data).filter("policy = 2").collect()
    } == {26}


def test_token_limit(spark, data):
    token_counts = sorted(queries.document_tokens(spark, data).collect())
    assert [row.n_bytes for row in token_counts] == [
        len((text or "").encode()) for _, text in documents()
    ]
    assert all(row.over_limit == (row.n_tokens > 1024) for row in token_counts)


def test_held_out_toxicity(spark, sample_data):
    labels = queries.read_table(spark, sample_data, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_data).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_held_out_languages(spark, sample_data):
    docs = queries.read_table(spark, sample_data, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, sample_data)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in predictions)
    assert (
        sum(row.lang == row.lang_pred for row in predictions)
        >= 0.98 * len(predictions)
        > 0
    )


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    spark, data, tmp_path
):
    segments = corpus_pipeline.run_pipeline(spark, data, str(tmp_path)).collect()
    tables = [
        read_published(spark, f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(
        table.dtypes == queries.read_table(spark, data, "documents").dtypes
        for table in tables
    )
    filtered_df, line_deduped_df, near_deduped_df, mixed_df = tables

    assert_same_rows(filtered_df.select("doc_id", "text"), documents()[:26])
    expected_deduped = [
        (doc_id, text, len(text))
        for doc_id, text, *_ in brute_force.deduplicate_lines(documents()[:26])
    ]
    assert_same_rows(
        line_deduped_df.select("doc_id", "text", "n_chars"), expected_deduped
    )
    assert_same_rows(
        near_deduped_df.select("doc_id", "text", "n_chars"), expected_deduped[:24]
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        copy_counts.total() == pytest.approx(36, abs=1)
        and max(copy_counts.values()) == 2
    )
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0)
        == copy_counts
    )
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)

    output_paths = sorted(tmp_path.rglob("*"))
    assert_same_rows(corpus_pipeline.run_pipeline(spark, data, str(tmp_path)), segments)
    assert sorted(tmp_path.rglob("*")) == output_paths


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_nulls_duplicates_conflicting_columns_and_empty_tables(
    spark, name, stage
):
    rows = [
        (None,) * 5,
        (1, "", "a", "x", 0),
        *[(2, generate_text(0, 20_000), None, None, None)] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA))
    result = stage(spark, docs, "")
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    expected_ids = {
        "quality_rules": [2, 2],
        "near_duplicates": [None, 1, 2],
        "source_mixing": [2] * 4,
    }
    assert_same_rows(
        result.select("doc_id"),
        [(doc_id,) for doc_id in expected_ids.get(name, [None, 1, 2, 2])],
    )
    assert stage(spark, docs.filter("doc_id > 9"), "").collect() == []
