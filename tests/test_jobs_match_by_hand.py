"""Compare iterative and approximate jobs with brute-force reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from mailsift.operators.vectors import signed
from mailsift.plans import cross_validation, inbox, thresholds, training, vocabulary
from tests.by_hand import (
    Corpus,
    compute_naive_bayes_margins,
    compute_confusion_counts,
    get_distinct_messages,
    sigmoid,
    signed_matrix,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.corpora import write_tables


@pytest.fixture(scope="module")
def corpus(messy_tables):
    return Corpus.of(messy_tables)


def test_self_training(spark, messy_tables, messy_data, corpus):
    message_ids, _, terms = zip(*get_distinct_messages(messy_tables))
    labelled = signed_matrix(corpus.terms, 10000)
    unlabelled = signed_matrix(terms, 10000)
    margins = compute_naive_bayes_margins(labelled, corpus.labels, unlabelled)
    for _ in range(5):
        margins = compute_naive_bayes_margins(
            np.vstack([labelled, unlabelled]),
            np.concatenate([corpus.labels, sigmoid(margins)]),
            unlabelled,
        )

    expected = [
        (message_id, margin, int(margin > 0))
        for message_id, margin in zip(message_ids, margins.tolist())
    ]
    assert_rows_equal(inbox.self_training(spark, messy_data), expected, tolerance=1e-7)


def test_train_on_errors(spark, messy_data, corpus):
    matrix = signed_matrix(corpus.terms, 3000)
    test_mask = corpus.folds == "set1"
    train_mask = corpus.folds == "set2"
    expected = []
    for iteration in range(1, 11):
        predictions = (
            compute_naive_bayes_margins(
                matrix[train_mask], corpus.labels[train_mask], matrix
            )
            > 0
        )
        new_error_mask = (predictions != corpus.labels) & ~train_mask & ~test_mask
        test_counts = compute_confusion_counts(
            corpus.labels[test_mask], predictions[test_mask]
        )
        expected.append(
            (iteration, int(train_mask.sum()), int(new_error_mask.sum()), *test_counts)
        )
        if not new_error_mask.any():
            break
        train_mask |= new_error_mask

    assert len(expected) > 2
    assert_rows_equal(training.train_on_errors(spark, messy_data), expected)


def test_train_on_errors_returns_zero_counts_when_first_fold_is_missing(
    spark, messy_data
):
    assert collect_rows(
        training.train_on_errors(spark, messy_data, first_fold="missing")
    ) == [(1, 0, 0, 0, 0, 0, 0)]


def test_calibration_matches_isotonic_regression(spark, messy_data, corpus):
    labels, margins = corpus.validation_margins(10000)
    levels, level_indices = np.unique(
        np.round(margins * 10).astype(int), return_inverse=True
    )
    doc_counts = np.bincount(level_indices)
    spam_counts = np.bincount(level_indices, labels).astype(int)

    def compute_isotonic_fit(i):
        return max(
            min(
                spam_counts[a:b].sum() / doc_counts[a:b].sum()
                for b in range(i + 1, len(doc_counts) + 1)
            )
            for a in range(i + 1)
        )

    expected = zip(
        levels.tolist(),
        doc_counts.tolist(),
        spam_counts.tolist(),
        (float(compute_isotonic_fit(i)) for i in range(len(levels))),
    )
    assert_rows_equal(thresholds.calibrate_margins(spark, messy_data), expected)


def test_bootstrap_interval_matches_resampling(spark, messy_data, corpus):
    labels, margins = corpus.validation_margins(300)
    sample_indices = np.random.default_rng(1).integers(
        len(labels), size=(20_000, len(labels))
    )
    y_true = labels[sample_indices]
    y_pred = (margins > 0)[sample_indices]
    f1_scores = 2 * (y_true & y_pred).sum(axis=1) / (y_true + y_pred).sum(axis=1)

    (result,) = cross_validation.bootstrap_f1_interval(
        spark, messy_data, widths=[300]
    ).collect()
    tp, fp, fn, _ = compute_confusion_counts(labels, margins > 0)
    assert (result.n, result.f1) == (
        len(labels),
        pytest.approx(2 * tp / (2 * tp + fp + fn)),
    )
    assert np.percentile(f1_scores, 1.5) <= result.low <= np.percentile(f1_scores, 3.5)
    assert (
        np.percentile(f1_scores, 96.5) <= result.high <= np.percentile(f1_scores, 98.5)
    )


def test_approx_margin_quantiles_are_within_rank_tolerance(
    spark, messy_tables, messy_data, corpus
):
    _, days, terms = zip(*get_distinct_messages(messy_tables))
    margins = compute_naive_bayes_margins(
        signed_matrix(corpus.terms, 10000), corpus.labels, signed_matrix(terms, 10000)
    )
    margins_by_day = defaultdict(list)
    for margin, day in sorted(zip(margins, days)):
        margins_by_day[day].append(margin)

    result = collect_rows(inbox.approx_margin_quantiles(spark, messy_data))
    assert len(result) == 5 * len(margins_by_day)
    for day, percentile, n, estimate in result:
        assert n == len(margins_by_day[day])
        min_rank = max(n * (percentile - 1) // 100, 1)
        max_rank = min(math.ceil(n * (percentile + 1) / 100) + 1, n)
        assert (
            margins_by_day[day][min_rank - 1] - 1e-6
            <= estimate
            <= margins_by_day[day][max_rank - 1] + 1e-6
        )


def test_approx_lexicon_size_is_exact_for_small_corpus(spark, messy_data, corpus):
    terms_by_scope = defaultdict(list)
    for fold, terms in zip(corpus.folds.tolist(), corpus.terms):
        terms_by_scope["fold", fold] += terms
        terms_by_scope["corpus", "all"] += terms
    expected = [
        (*scope, len(terms), len(set(terms))) for scope, terms in terms_by_scope.items()
    ]
    assert_rows_equal(vocabulary.approx_lexicon_size(spark, messy_data), expected)


def test_approx_frequent_terms_are_exact_for_small_corpus(
    spark, messy_tables, messy_data
):
    counts = Counter(
        term
        for terms in Corpus.of(messy_tables, stop_file=None).terms
        for term in terms
    )
    expected = [
        (term, n, counts.total())
        for term, n in counts.items()
        if 1000 * n >= counts.total()
    ]
    assert 0 < len(expected) < len(counts)
    assert_rows_equal(vocabulary.approx_frequent_terms(spark, messy_data), expected)


def test_sketches_handle_empty_corpus(spark, tmp_path):
    data_dir = write_tables({}, tmp_path)
    assert collect_rows(vocabulary.approx_lexicon_size(spark, data_dir)) == [
        ("corpus", "all", 0, 0)
    ]
    assert collect_rows(vocabulary.approx_frequent_terms(spark, data_dir)) == []
