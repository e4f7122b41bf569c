"""Hashing and scoring process each batch in bounded slices to limit memory use on long texts."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from mailsift.functions import sparse
from mailsift.operators.bounded import create_literal_df
from mailsift.operators.vectors import (
    to_dense_values,
    signed,
    to_vectors,
    to_vectors_by_choice,
    unsigned,
    vector_total,
)
from tests.by_hand import Corpus, signed_matrix
from tests.compare import assert_rows_equal

MAX_ENTRIES = 100_000


def test_batch_of_long_texts_is_hashed_in_slices(spark, monkeypatch):
    original_sum_buckets = sparse._sum_buckets

    def sum_buckets_with_limit(row_indices, codes, size):
        if len(codes) > MAX_ENTRIES:
            raise MemoryError(f"{len(codes)} terms at once")
        return original_sum_buckets(row_indices, codes, size)

    monkeypatch.setattr(sparse, "_sum_buckets", sum_buckets_with_limit)
    documents = spark.range(100, numPartitions=1).selectExpr(
        "id", "array_repeat('win', int(3000 + id)) AS terms"
    )
    totals = to_vectors(documents, unsigned(8)).select("id", vector_total())
    assert_rows_equal(totals, [(i, 3000 + i) for i in range(100)])


def test_batch_of_long_vectors_is_scored_in_slices(spark):
    def take_with_limit(indices, mode):
        if len(indices) > MAX_ENTRIES:
            raise MemoryError(f"{len(indices)} weights at once")
        return np.arange(4000.0).take(indices, mode=mode)

    weights = SimpleNamespace(value=SimpleNamespace(take=take_with_limit))
    columns = map(
        F.expr,
        [
            "sequence(0, 2999)",
            "array_repeat(2, 3000)",
            "IF(id < 30, NULL, array(0, id))",
        ],
    )
    products = spark.range(100, numPartitions=1).select(
        "id", sparse.dot_products(*columns, weights)
    )
    base_product = 2.0 * sum(range(3000))
    assert_rows_equal(
        products,
        [
            (i, [] if i < 30 else [base_product, base_product + 6000 * i])
            for i in range(100)
        ],
    )


def test_vectors_are_independent_of_slicing_and_all_choices_share_one_udf_call(
    spark, messy_tables, monkeypatch, capsys
):
    monkeypatch.setattr(sparse, "ENTRIES_PER_SLICE", 20)
    term_lists = [[], *Corpus.of(messy_tables).terms, ["win"] * 50, []]
    widths = [(5,), (1, 17)]
    rows = [(i, i % 2, terms) for i, terms in enumerate(term_lists)]
    documents = create_literal_df(
        spark, "id int, choice int, terms array<string>", [*rows, (-1, None, ["win"])]
    )
    vectors = to_vectors_by_choice(
        documents, "choice", [signed(*choice_widths) for choice_widths in widths]
    )
    expected = [
        (i, width, signed_matrix([terms], width).astype(np.int64)[0].tolist())
        for i, choice, terms in rows
        for width in widths[choice]
    ]
    assert_rows_equal(
        vectors.select("id", "width", to_dense_values()), [*expected, (-1, None, None)]
    )
    vectors.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
