"""Feature hashing."""

import numpy as np
import pytest

from mailsift.operators.bounded import create_single_column_df, create_literal_df
from mailsift.operators.vectors import (
    HashingConfig,
    to_dense_values,
    build_hashings,
    signed,
    to_vectors,
    unsigned,
    explode_vectors,
    with_hash_buckets,
)
from tests.by_hand import Corpus, signed_matrix
from tests.compare import assert_rows_equal, collect_rows


def make_documents_df(spark, term_lists):
    return create_literal_df(
        spark, "id int, terms array<string>", enumerate(term_lists)
    )


def test_terms_hash_to_expected_buckets_and_signs(spark):
    buckets = with_hash_buckets(
        create_single_column_df(spark, "term string", ["", "cash", "win", "paper"]),
        [1000],
    )
    assert_rows_equal(
        buckets,
        [
            ("", 1000, 424, -1),
            ("cash", 1000, 536, -1),
            ("win", 1000, 728, 1),
            ("paper", 1000, 100, 1),
        ],
    )


@pytest.mark.parametrize(
    ("terms", "without_signs", "with_signs"),
    [
        ("win win cash prize now", [3, 0, 1, 0, 0, 0, 1, 0], [1, 0, 1, 0, 0, 0, 1, 0]),
        (
            "free free cash offer prize",
            [1, 0, 0, 1, 2, 0, 1, 0],
            [1, 0, 0, 1, 2, 0, 1, 0],
        ),
        ("win cash", [2, 0, 0, 0, 0, 0, 0, 0], [0] * 8),
        ("", [0] * 8, [0] * 8),
    ],
)
def test_colliding_terms_add_up_or_cancel(spark, terms, without_signs, with_signs):
    vectors = to_vectors(
        make_documents_df(spark, [terms.split()]), signed(8) + unsigned(8)
    )
    assert_rows_equal(
        vectors.select("signed", to_dense_values()),
        [(False, without_signs), (True, with_signs)],
    )


def test_unsigned_values_count_every_occurrence_and_bound_signed_values(
    spark, messy_tables
):
    term_lists = Corpus.of(messy_tables).terms
    vectors = to_vectors(
        make_documents_df(spark, term_lists), signed(5) + unsigned(5)
    ).orderBy("signed", "id")
    unsigned_values, signed_values = np.split(
        np.array([row for (row,) in collect_rows(vectors.select(to_dense_values()))]), 2
    )
    assert unsigned_values.sum(axis=1).tolist() == [len(terms) for terms in term_lists]
    assert (signed_values <= unsigned_values).all() and (
        signed_values < unsigned_values
    ).any()
    assert (signed_values % 2 == unsigned_values % 2).all()


def test_vectors_do_not_depend_on_batch_boundaries(spark, messy_tables, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    term_lists = [[], *Corpus.of(messy_tables).terms, []]
    vectors = to_vectors(
        make_documents_df(spark, term_lists).repartition(3), signed(1, 17)
    )
    expected = [
        (i, width, row)
        for width in (1, 17)
        for i, row in enumerate(
            signed_matrix(term_lists, width).astype(np.int64).tolist()
        )
    ]
    assert_rows_equal(vectors.select("id", "width", to_dense_values()), expected)


def test_vector_indices_match_term_buckets_up_to_max_width(spark):
    terms = create_single_column_df(
        spark, "term string", ["", "é", *(f"t{i}" for i in range(200))]
    )
    widths = [7, 2**31 - 1]
    vectors = to_vectors(
        terms.selectExpr("term", "array(term) AS terms"), signed(*widths)
    )
    columns = ("term", "width", "feature")
    assert_rows_equal(
        explode_vectors(vectors).select(*columns),
        collect_rows(with_hash_buckets(terms, widths).select(*columns)),
    )


@pytest.mark.parametrize(
    "hashings", [[], [HashingConfig(0)], [HashingConfig(8), HashingConfig(-1, False)]]
)
def test_rejects_missing_or_non_positive_widths(spark, hashings):
    with pytest.raises(ValueError, match="at least 1"):
        to_vectors(make_documents_df(spark, []), hashings)


def test_rejects_unknown_feature_mode():
    with pytest.raises(ValueError, match="unknown feature mode"):
        build_hashings("Signed", [8])
