"""Scalability properties, verified through query plans and skewed data."""

import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailsift.operators.bounded import create_literal_df
from mailsift.operators.changes import deduplicate_within_batches
from mailsift.operators.joins import BROADCAST_BYTES_CONF, SkewAwareLookup
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.ordering import running_totals, with_position
from mailsift.operators.sketches import estimate_vocabulary_size, frequent_terms
from mailsift.operators.term_ranking import top_terms_by_class_ratio
from mailsift.operators.terms import count_terms, to_documents
from mailsift.operators.validation import score_out_of_fold
from mailsift.operators.vectors import (
    WIDTHS,
    signed,
    to_vectors,
    to_vectors_by_choice,
    explode_vectors,
)
from mailsift.operators.verdicts import with_verdicts
from mailsift.session import materialize
from mailsift.sources import keyed
from mailsift.sources.corpus_store import CorpusStore
from mailsift.sources.tables import MailData
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def documents(spark, messy_data):
    return to_documents(
        MailData(spark, messy_data).files().select("file_path", "label", "contents"),
        ["the"],
    )


def count_tokenisations(plan):
    return plan.count("regexp_extract_all(coalesce(contents")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_preprocessing_tokenises_once_in_jvm_without_shuffle(plan_of, documents):
    plan = plan_of(count_terms(documents))
    assert (
        count_tokenisations(plan),
        plan.count("sort_array"),
        count_shuffles(plan),
    ) == (1, 1, 0)
    assert "Python" not in plan
    assert "ReadSchema: struct<file_path:string,contents:string>" in plan


def test_all_widths_are_hashed_in_one_udf_call_without_shuffle(plan_of, documents):
    plan = plan_of(explode_vectors(to_vectors(documents, signed(*WIDTHS))))
    assert (
        count_tokenisations(plan),
        plan.count("ArrowEvalPython"),
        count_shuffles(plan),
    ) == (1, 1, 0)


def test_hashed_scoring_needs_no_shuffle(plan_of, documents):
    vectors = to_vectors(documents, signed(*WIDTHS))
    plan = plan_of(
        NaiveBayes.train(vectors).score(vectors).filter("margin IS NOT NULL")
    )
    assert (plan.count("ArrowEvalPython"), count_shuffles(plan)) == (2, 0)
    assert "NestedLoop" not in plan


def test_join_based_scoring_does_not_group_by_contents(spark, plan_of, documents):
    model = NaiveBayes.train(documents)
    mails = spark.range(2).selectExpr(
        "IF(id = 0, NULL, id) AS message_id", "repeat('win cash ', 100000) AS contents"
    )
    scored_df = with_verdicts(mails, model, ["the"], keep_text=True)
    assert not re.search(r"keys?=\[[^\]]*contents", plan_of(scored_df))
    expected = [(None, 900_000, "spam"), (1, 900_000, "spam")]
    assert_rows_equal(
        scored_df.selectExpr("message_id", "length(contents)", "verdict"), expected
    )


def test_passthrough_vectors_are_not_grouping_keys(plan_of, documents, tiny_broadcasts):
    vectors = to_vectors(documents, signed(1000))
    input_df = vectors.withColumn("_vector", F.struct("features", "counts"))
    scored_df = NaiveBayes.train(vectors).score(input_df, carry=["_vector"])
    assert not re.search(r"keys?=\[[^\]]*_vector", plan_of(scored_df))
    assert_rows_equal(
        scored_df.select("file_path", "_vector"),
        collect_rows(input_df.select("file_path", "_vector")),
    )


def test_each_row_uses_only_its_selected_hashing_configs(documents):
    choices = [signed(8), signed(16, 32)]
    expected = [
        to_vectors(documents.filter(F.col("label") == n), hashings)
        for n, hashings in enumerate(choices)
    ]
    assert_rows_equal(
        to_vectors_by_choice(documents, "label", choices),
        collect_rows(expected[0]) + collect_rows(expected[1]),
    )


def test_merge_prunes_contents_column_and_pushes_down_key_filters(
    spark, messy_data, plan_of, tmp_path, monkeypatch
):
    data = MailData(spark, messy_data)
    store = CorpusStore(spark, str(tmp_path))
    plans = []
    store.create(data.table("mail_files"), 4 * keyed.BUCKET_BYTES)
    monkeypatch.setattr(
        keyed, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    store.apply(data.table("file_changes").limit(3))

    (scan,) = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "/copies/" in line
    ]
    assert "EqualTo(file_path," in scan
    assert scan.endswith(
        "ReadSchema: struct<file_path:string,modified_at:timestamp_ntz,change_id:bigint>"
    )
    for file in tmp_path.glob("copies/*/*/part-*"):
        paths = pq.read_table(file)["file_path"].to_pylist()
        assert paths == sorted(paths)


def test_holdout_fold_filter_is_pushed_down_to_parquet(spark, messy_data, plan_of):
    assert "StringStartsWith(file_path,set1/)" in plan_of(
        MailData(spark, messy_data).split("set1")[1]
    )


def test_cross_validation_job_count_is_independent_of_folds_and_widths(
    spark, documents
):
    def count_jobs(n_folds, widths):
        job_group = f"{n_folds} folds"
        spark.sparkContext.setJobGroup(job_group, job_group)
        folds_df = documents.withColumn(
            "fold", F.pmod(F.hash("file_path"), F.lit(n_folds))
        )
        score_out_of_fold(to_vectors(folds_df, signed(*widths))).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(40, [8, 16, 32, 64]) == count_jobs(3, [8])


def test_lookup_broadcasts_hot_keys_and_shuffles_the_rest_evenly(spark, set_conf):
    set_conf(BROADCAST_BYTES_CONF, "4000")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "id * 10 AS value")
    key_expr = "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 7 = 0 THEN -1 WHEN id % 11 = 0 THEN NULL ELSE id END"
    skewed_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", f"{key_expr} AS key"
    )

    lookup = SkewAwareLookup(lookup_df, ["key"])
    joined_df = lookup.join(skewed_df)
    assert not lookup.is_small
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 30_000 / 6


def test_positions_and_running_totals_span_many_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "9")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).selectExpr("id * 7 % 500 AS n", "id % 2 AS parity")
    assert_rows_equal(
        with_position(df.select("n"), F.desc("n"), "place"),
        [(n, 499 - n) for n in range(500)],
    )

    totals = running_totals(df, "n", {"total": "n"}, ["parity"]).select(
        "n", "total", "total_overall"
    )
    assert_rows_equal(
        totals,
        [
            (n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 500, 2)))
            for n in range(500)
        ],
    )


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    assert deduplicate_within_batches(df, "key").selectExpr(
        "count_if(key = -1)", "count_if(key != -1)"
    ).first() == (3, 6000)


def test_ratios_are_ranked_exactly_beyond_double_precision(spark):
    counts = [(f"t{i}", 10**15 + i * 7 % 5, 10**15 + i * 7 % 5 + 1) for i in range(5)]
    ranked_df = top_terms_by_class_ratio(
        create_literal_df(spark, "feature string, spam bigint, ham bigint", counts), 5
    )
    sorted_counts = sorted(counts, key=lambda row: Fraction(row[1] + 1, row[2] + 1))
    expected = [(rank, row[0]) for rank, row in enumerate(sorted_counts, 1)]
    assert_rows_equal(
        ranked_df.filter("side = 'ham'").select("rank", "feature"), expected
    )


def test_large_vocabulary_estimates_are_accurate_and_independent_of_partitioning(spark):
    def compute_estimates(n_partitions):
        df = spark.range(600_000, numPartitions=n_partitions)
        return estimate_vocabulary_size(
            df.selectExpr("id % 2 AS fold", "array(string(id % 400000)) AS terms")
        )

    estimates = collect_rows(compute_estimates(1))
    assert_rows_equal(compute_estimates(7), estimates)
    for fold, _, estimate in estimates:
        assert estimate == pytest.approx(400_000 if fold is None else 200_000, rel=0.02)


def test_frequent_terms_stay_within_error_bounds_when_sketch_overflows(spark):
    term_expr = "CASE WHEN id % 3 = 1 THEN '' WHEN id % 999 = 0 THEN 'in' WHEN id % 1113 = 0 THEN 'out' ELSE string(id) END"
    documents = spark.range(1_000_000, numPartitions=5).selectExpr(
        f"array({term_expr}) AS terms"
    )
    estimates = {
        row.term: row.estimate
        for row in frequent_terms(documents, 0.001, 0.0001).collect()
    }
    assert estimates == {
        "": pytest.approx(333_333, abs=100),
        "in": pytest.approx(1002, abs=100),
    }
