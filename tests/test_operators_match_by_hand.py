"""Compare operators and job options with independently computed reference results."""

import math
from itertools import compress

import numpy as np
import pytest

from mailsift.operators.adaptation import train_nightly_models
from mailsift.operators.bernoulli import score_bernoulli
from mailsift.operators.bounded import create_literal_df
from mailsift.operators.counts import cumulative_counts
from mailsift.operators.lexicon import coverage_by_fold, lexicon_of, to_lexicon_vectors
from mailsift.operators.metrics import contingency
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.personal import score_by_owner
from mailsift.operators.term_ranking import top_terms_by_contribution
from mailsift.operators.thresholds import (
    area_under_curve,
    cutoff_curve,
    thresholds_for_fp_budgets,
)
from mailsift.operators.validation import nested_cross_validate
from mailsift.operators.vectors import signed, to_vectors, unsigned
from mailsift.plans import cross_validation, evaluation, inbox, preprocessing, training
from mailsift.sources.models import ModelSettings, load_settings
from mailsift.sources.reports import read_rows
from mailsift.sources.tables import MailData
from tests import by_hand
from tests.by_hand import (
    Corpus,
    compute_naive_bayes_margins,
    compute_confusion_counts,
    signed_matrix,
    term_matrix,
    unsigned_matrix,
)
from tests.compare import assert_rows_equal
from tests.corpora import write_tables


@pytest.fixture(scope="module")
def corpus(messy_tables):
    return Corpus.of(messy_tables)


@pytest.fixture(scope="module")
def data(spark, messy_data):
    return MailData(spark, messy_data)


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        (1, 3.0, 1),
        (0, 2.0, 1),
        (1, 2.0, 1),
        (1, 0.6, 1),
        (0, -1.0, 0),
        (0, -1.2, 0),
        (1, -4.0, 0),
        (0, None, 0),
    ]
    return create_literal_df(spark, "label int, margin double, prediction int", rows)


def get_test_fold_rows(corpus, *columns):
    return zip(
        *(
            column[corpus.folds == "set1"].tolist()
            for column in (corpus.paths, *columns)
        )
    )


def test_lexicon_and_vectors_match_reference(data, corpus):
    train_docs = list(compress(corpus.terms, corpus.folds != "set1"))
    terms = corpus.lexicon(corpus.folds != "set1")
    lexicon_df = lexicon_of(data.training("set1"))
    term_counts = [
        [document.count(term) for document in train_docs if term in document]
        for term in terms
    ]
    assert_rows_equal(
        lexicon_df,
        [
            (term, i, sum(term_counts[i]), len(term_counts[i]))
            for i, term in enumerate(terms)
        ],
    )

    rows = zip(corpus.paths.tolist(), term_matrix(corpus.terms, terms).astype(int))
    expected = [
        (path, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for path, row in rows
    ]
    assert_rows_equal(
        to_lexicon_vectors(data.documents().select("file_path", "terms"), lexicon_df),
        expected,
    )


def test_out_of_fold_lexicon_coverage(data, corpus):
    expected = []
    for fold in set(corpus.folds.tolist()):
        lexicon, fold_docs = set(corpus.lexicon(corpus.folds != fold)), list(
            compress(corpus.terms, corpus.folds == fold)
        )
        oov_terms = [
            term for terms in fold_docs for term in terms if term not in lexicon
        ]
        token_count = sum(map(len, fold_docs))
        uncovered_doc_count = sum(map(lexicon.isdisjoint, fold_docs))
        expected.append(
            (
                fold,
                len(fold_docs),
                token_count,
                len(oov_terms),
                len(set(oov_terms)),
                uncovered_doc_count,
                1 - len(oov_terms) / token_count,
            )
        )
    assert_rows_equal(coverage_by_fold(data.documents(), "file_path"), expected)


def test_contingency_table(predictions):
    table = {"spam": (3, 1, 4), "ham": (1, 3, 4), "total": (4, 4, 8)}
    expected = [
        (predicted, actual, n)
        for predicted, row in table.items()
        for actual, n in zip(table, row)
    ]
    assert_rows_equal(contingency(predictions), expected)


def test_auc_cutoff_curve_and_false_positive_budgets(predictions):
    assert_rows_equal(area_under_curve(predictions), [(4, 3, (3 + 2.5 + 2 + 0) / 12)])
    expected_curve = [
        (3, 1, 0, 3, 3),
        (2, 2, 1, 2, 2),
        (1, 3, 1, 1, 2),
        (-1, 3, 3, 1, 0),
        (-4, 4, 3, 0, 0),
    ]
    assert_rows_equal(
        cutoff_curve(predictions, 1).select("level", "tp", "fp", "fn", "tn"),
        expected_curve,
    )
    expected_thresholds = [
        (333, 2.0, 1, 0, 3, 3),
        (334, -1.0, 3, 1, 1, 2),
        (700, -1.2, 3, 2, 1, 1),
    ]
    assert_rows_equal(
        thresholds_for_fp_budgets(predictions, [333, 334, 700]), expected_thresholds
    )


def test_bernoulli_scores_match_reference(data, corpus):
    train_mask = corpus.folds != "set1"
    has_term = term_matrix(corpus.terms, corpus.lexicon(train_mask)) > 0

    def compute_log_score(label):
        class_rows = has_term[train_mask & (corpus.labels == label)]
        term_probs = (class_rows.sum(axis=0) + 1) / (len(class_rows) + 2)
        return math.log(len(class_rows) + 1) + np.log(
            np.where(has_term, term_probs, 1 - term_probs)
        ).sum(axis=1)

    scored_df = score_bernoulli(*data.split("set1"))
    assert_rows_equal(
        scored_df.select("file_path", "margin"),
        get_test_fold_rows(corpus, compute_log_score(1) - compute_log_score(0)),
    )


def test_per_owner_scores_match_reference(messy_tables, data, corpus):
    owner_by_path = {path: owner for path, owner, *_ in messy_tables["mail_files"]}
    owners = np.array([owner_by_path[path] for path in corpus.paths])
    train_mask = corpus.folds != "set1"
    margins = corpus.exact_margins(train_mask)
    model_types = np.full(len(owners), "shared")
    for owner_mask in (owners == owner for owner in set(owners) - {None}):
        if len(set(corpus.labels[owner_mask & train_mask])) == 2:
            margins[owner_mask], model_types[owner_mask] = (
                corpus.exact_margins(owner_mask & train_mask)[owner_mask],
                "own",
            )
    scored_df = score_by_owner(*data.split("set1", "mailbox_id"), "mailbox_id")
    assert_rows_equal(
        scored_df.select("file_path", "model", "margin"),
        get_test_fold_rows(corpus, model_types, margins),
    )


def test_nightly_models_use_only_reports_from_previous_days(messy_tables, data, corpus):
    message_ids, days, terms = zip(*by_hand.get_distinct_messages(messy_tables))
    first_reports = {}
    for _, message_id, reported_at, is_spam in sorted(
        messy_tables["user_reports"], key=lambda report: (report[2], report[0])
    ):
        if is_spam is not None and message_id in message_ids:
            first_reports.setdefault(
                message_ids.index(message_id), (reported_at.date(), is_spam)
            )
    corpus_matrix = signed_matrix(corpus.terms, 64)
    inbox_matrix = signed_matrix(terms, 64)
    expected = []
    for i, day in enumerate(days):
        feedback_labels = {
            row: label
            for row, (report_date, label) in first_reports.items()
            if max(report_date, days[row]) < day
        }
        train_matrix = np.vstack([corpus_matrix, inbox_matrix[list(feedback_labels)]])
        labels = np.append(corpus.labels, list(feedback_labels.values()))
        expected.append(
            (
                message_ids[i],
                float(
                    compute_naive_bayes_margins(train_matrix, labels, inbox_matrix[i])
                ),
            )
        )

    messages_df = to_vectors(data.messages(), signed(64)).distinct()
    models = train_nightly_models(
        to_vectors(data.documents(), signed(64)),
        messages_df,
        data.table("user_reports"),
    )
    assert_rows_equal(
        models.score(messages_df).select("message_id", "margin"), expected
    )


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [
        (False, [(1, 0, 1, 0), (3, 0, 3, 4)]),
        (True, [(1, 0, 3, 4), (3, 0, 3, 4), (3, 1, 0, 5)]),
    ],
)
def test_counts_accumulate_over_steps(spark, inclusive, expected):
    rows = [(2, None, 0, 1, 0), (2, 1, 0, 2, 4), (2, 3, 1, 0, 5), (2, 4, 0, 9, 9)]
    counts_df = create_literal_df(
        spark, "width int, step int, feature int, spam long, ham long", rows
    )
    cumulative_df = cumulative_counts(
        counts_df,
        "step",
        create_literal_df(spark, "width int, step int", [(2, 1), (2, 3)]),
        inclusive,
    )
    assert_rows_equal(cumulative_df.drop("width"), expected)


def test_top_terms_by_contribution(data, corpus):
    train_mask, expected = corpus.folds != "set1", []
    lexicon = corpus.lexicon(train_mask)
    matrix = term_matrix(corpus.terms, lexicon)
    spam_counts, ham_counts = (
        matrix[train_mask & (corpus.labels == label)].sum(axis=0) + 1
        for label in (1, 0)
    )
    weights = np.log(spam_counts / spam_counts.sum()) - np.log(
        ham_counts / ham_counts.sum()
    )
    for path, counts in get_test_fold_rows(corpus, matrix):
        contributions = [
            (term, float(count * weight))
            for term, count, weight in zip(lexicon, counts, weights)
            if count
        ]
        ranked = sorted(
            contributions, key=lambda item: (-round(abs(item[1]), 6), item[0])
        )
        expected += [(path, rank, *item) for rank, item in enumerate(ranked[:2], 1)]
    top_terms_df = top_terms_by_contribution(
        NaiveBayes.train(data.training("set1")), data.split("set1")[1], "file_path", 2
    )
    assert_rows_equal(
        top_terms_df.select("file_path", "rank", "term", "contribution"), expected
    )


def test_nested_cross_validation_matches_retraining(data, corpus):
    matrix = signed_matrix(corpus.terms, 32)
    folds = set(corpus.folds.tolist())
    expected = []

    def evaluate_fold(fold, test_fold):
        train_mask = (corpus.folds != fold) & (corpus.folds != test_fold)
        eval_mask = corpus.folds == fold
        margins = compute_naive_bayes_margins(
            matrix[train_mask], corpus.labels[train_mask], matrix[eval_mask]
        )
        return compute_confusion_counts(corpus.labels[eval_mask], margins > 0)

    for test_fold in folds:
        pooled_counts = map(
            sum, zip(*(evaluate_fold(fold, test_fold) for fold in folds - {test_fold}))
        )
        expected += [
            (test_fold, False, *pooled_counts),
            (test_fold, True, *evaluate_fold(test_fold, test_fold)),
        ]
    result_df = nested_cross_validate(data.documents(), signed(32))
    assert_rows_equal(
        result_df.select("test_fold", "is_test", "tp", "fp", "fn", "tn"), expected
    )


def test_supplied_lexicon_has_one_feature_per_row(
    spark, messy_tables, messy_data, corpus
):
    matrix = term_matrix(corpus.terms, [word for _, word in messy_tables["word_list"]])
    train_mask = corpus.folds != "set1"
    margins = compute_naive_bayes_margins(
        matrix[train_mask], corpus.labels[train_mask], matrix
    )
    result_df = training.supplied_lexicon_classifier(spark, messy_data).select(
        "file_path", "matched", "margin"
    )
    assert_rows_equal(
        result_df, get_test_fold_rows(corpus, matrix.sum(axis=1).astype(int), margins)
    )


def test_unsigned_mode(spark, messy_data, corpus):
    matrix = unsigned_matrix(corpus.terms, 16)
    train_mask = corpus.folds != "set1"
    result_df = training.nb_predict(
        spark, messy_data, mode="unsigned", width=16
    ).select("file_path", "margin")
    assert_rows_equal(
        result_df,
        get_test_fold_rows(
            corpus,
            compute_naive_bayes_margins(
                matrix[train_mask], corpus.labels[train_mask], matrix
            ),
        ),
    )


def test_cross_corpus_evaluation_returns_scores_and_writes_report(
    spark, messy_tables, messy_data, corpus, tmp_path
):
    # Synthetic test emails from a separate folder.
    files = [
        ("new/spmsg1", 1, None, "the cash bonus unheard"),
        ("new/msg1", 1, None, "agenda trees"),
    ]
    test_corpus = Corpus.of({**messy_tables, "mail_files": files})
    test_dir = write_tables({"mail_files": files}, tmp_path)
    margins = compute_naive_bayes_margins(
        unsigned_matrix(corpus.terms, 64),
        corpus.labels,
        unsigned_matrix(test_corpus.terms, 64),
    )
    settings = {
        "test_dir": test_dir,
        "modes": ["unsigned"],
        "width": 64,
        "output": f"{tmp_path}/out",
    }
    result_df = evaluation.cross_corpus_evaluation(spark, messy_data, **settings)
    assert_rows_equal(
        result_df.select("file_path", "margin"),
        zip(test_corpus.paths.tolist(), margins.tolist()),
    )

    schema = "config string, tp int, fp int, fn int, tn int, recall float, precision float, f1 float, accuracy float"
    report_df = read_rows(spark, f"{tmp_path}/out/cross_corpus_report", schema)
    assert_rows_equal(
        report_df.select(report_df.columns[:5]),
        [("unsigned_64", *compute_confusion_counts(test_corpus.labels, margins > 0))],
    )


@pytest.mark.parametrize("inline_words", [20_000, 1], ids=["short list", "long list"])
def test_scoring_uses_stop_words_saved_with_model(
    spark, messy_tables, tmp_path, monkeypatch, inline_words
):
    monkeypatch.setattr("mailsift.operators.terms.MAX_INLINE_STOP_WORDS", inline_words)
    train_dir = write_tables(messy_tables, tmp_path / "before")
    inbox.train_model(
        spark,
        train_dir,
        mode="unsigned",
        width=32,
        stop_file="wide",
        output=str(tmp_path),
    )
    stop_words = by_hand.get_stop_words(messy_tables, "wide")
    saved_settings = load_settings(spark, f"{tmp_path}/model")
    assert saved_settings.hashings == unsigned(32) and (
        inline_words == 1 or saved_settings == ModelSettings(stop_words, unsigned(32))
    )

    train_corpus = Corpus.of(messy_tables, "wide")
    terms_by_id = {
        row[0]: by_hand.extract_terms(row[4], stop_words)
        for row in messy_tables["inbox_mail"]
    }
    margins = compute_naive_bayes_margins(
        unsigned_matrix(train_corpus.terms, 32),
        train_corpus.labels,
        unsigned_matrix(list(terms_by_id.values()), 32),
    )
    inbox_only_dir = write_tables(
        {"inbox_mail": messy_tables["inbox_mail"]}, tmp_path / "after"
    )
    result_df = inbox.score_inbox(
        spark, inbox_only_dir, model_path=f"{tmp_path}/model"
    ).select("message_id", "margin")
    assert_rows_equal(
        result_df,
        [
            (message_id, margin if terms_by_id[message_id] else None)
            for message_id, margin in zip(terms_by_id, margins.tolist())
        ],
    )


def test_rejects_unknown_names_and_too_few_folds(
    spark, messy_tables, messy_data, tmp_path
):
    with pytest.raises(ValueError, match="unknown stop file"):
        preprocessing.term_counts(spark, messy_data, stop_file="basik")
    for job in (training.nb_train, cross_validation.cross_validate):
        with pytest.raises(ValueError, match="unknown test fold"):
            job(spark, messy_data, test_fold="set 1")
    two_fold_rows = [
        row
        for row in messy_tables["mail_files"]
        if row[0].startswith(("set1/", "set2/"))
    ]
    with pytest.raises(ValueError, match="at least 3 folds"):
        cross_validation.cross_validate(
            spark, write_tables({"mail_files": two_fold_rows}, tmp_path)
        )
