"""Reference implementation of the classifier on dense NumPy arrays, independent of the library and its SQL."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import compress

import numpy as np

from tests.corpora import Tables


def extract_terms(text: str | None, stop_words: set[str]) -> list[str]:
    pairs = [
        (token, token.lower().removesuffix("s"))
        for token in re.findall("[A-Za-z0-9_]+", text or "")
    ]
    return [term for token, term in pairs if stop_words.isdisjoint((token, term))]


def get_stop_words(tables: Tables, stop_file: str | None = "basic") -> set[str]:
    lines = [line for name, _, line in tables["stop_lines"] if name == stop_file]
    return {word for line in lines for word in re.split("[^A-Za-z0-9_]+", line)}


def signed_matrix(
    term_lists: list[list[str]], width: int, sign: int = -1
) -> np.ndarray:
    matrix = np.zeros((len(term_lists), width))
    for row, terms in enumerate(term_lists):
        for term in terms:
            matrix[
                row, int(hashlib.md5(term.encode()).hexdigest()[:15], 16) % width
            ] += sign ** len(term)
    return np.abs(matrix)


def unsigned_matrix(term_lists: list[list[str]], width: int) -> np.ndarray:
    return signed_matrix(term_lists, width, sign=1)


def term_matrix(
    term_lists: list[list[str]], vocabulary: list[str | None]
) -> np.ndarray:
    """Build a document-term count matrix using each term's first vocabulary index. Unknown terms are ignored."""
    matrix = np.zeros((len(term_lists), len(vocabulary)))
    for row, terms in enumerate(term_lists):
        for term in set(terms).intersection(vocabulary):
            matrix[row, vocabulary.index(term)] = terms.count(term)
    return matrix


@dataclass
class Corpus:
    paths: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    terms: list[list[str]]

    @classmethod
    def of(cls, tables: Tables, stop_file: str | None = "basic") -> Corpus:
        stop_words = get_stop_words(tables, stop_file)
        terms_by_path = {
            path: extract_terms(text, stop_words)
            for path, _, _, text in tables["mail_files"]
            if path.count("/") == 1
        }
        paths = [path for path, terms in terms_by_path.items() if terms]
        folds, names = zip(*(path.split("/") for path in paths))
        labels = [int("spmsg" in name) for name in names]
        return cls(
            np.array(paths),
            np.array(folds),
            np.array(labels),
            [terms_by_path[path] for path in paths],
        )

    def lexicon(self, mask: np.ndarray) -> list[str]:
        return sorted({term for terms in compress(self.terms, mask) for term in terms})

    def exact_margins(self, train_mask: np.ndarray) -> np.ndarray:
        """Return margins for all documents from an exact-term model trained on those selected by ``train_mask``."""
        matrix = term_matrix(self.terms, self.lexicon(train_mask))
        return compute_naive_bayes_margins(
            matrix[train_mask], self.labels[train_mask], matrix
        )

    def validation_margins(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return labels and cross-validation margins for the documents outside set1, retraining for each fold."""
        matrix = signed_matrix(self.terms, width)
        margins = np.zeros(len(self.paths))
        cv_mask = self.folds != "set1"
        for fold in set(self.folds[cv_mask]):
            train_mask = cv_mask & (self.folds != fold)
            val_mask = self.folds == fold
            margins[val_mask] = compute_naive_bayes_margins(
                matrix[train_mask], self.labels[train_mask], matrix[val_mask]
            )
        return self.labels[cv_mask], margins[cv_mask]


def get_distinct_messages(tables: Tables) -> list[tuple]:
    """Return the ID, received date and terms of each distinct message that has terms."""
    stop_words = get_stop_words(tables)
    messages = [
        (row[0], row[3].date(), extract_terms(row[4], stop_words))
        for row in set(tables["inbox_mail"])
    ]
    return [message for message in messages if message[2]]


def compute_naive_bayes_margins(
    train_matrix: np.ndarray, labels: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    def score_class(membership: np.ndarray) -> np.ndarray:
        smoothed_counts = membership @ train_matrix + 1
        return np.log(membership.sum() + 1) + test_matrix @ np.log(
            smoothed_counts / smoothed_counts.sum()
        )

    margins = score_class(labels) - score_class(1 - labels)
    return np.where(np.abs(margins) <= 1e-9, 0, margins)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def compute_confusion_counts(
    labels: np.ndarray, predictions: np.ndarray
) -> tuple[int, ...]:
    cells = [(1, True), (0, True), (1, False), (0, False)]
    return tuple(
        int(np.sum((labels == label) & (predictions == prediction)))
        for label, prediction in cells
    )
