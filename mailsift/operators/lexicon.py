"""Lexicons: exact terms as features. A lexicon is a DataFrame, so the vocabulary can be arbitrarily large."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.counts import merge_counts, count_features
from mailsift.operators.joins import SkewAwareLookup, semi_join
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.ordering import with_position
from mailsift.operators.terms import to_bags
from mailsift.session import materialize


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct ``term`` with its number of ``occurrences``."""
    return (
        documents.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )


def lexicon_of(documents: DataFrame) -> DataFrame:
    """Return each distinct ``term`` with its frequencies and a zero-based ``feature`` index assigned in byte order."""
    # Append each document's distinct terms to its terms, so one aggregation yields both term and document frequency.
    with_length = documents.selectExpr("size(terms) AS n", "terms")
    entries = with_length.selectExpr(
        "n", "posexplode(concat(terms, array_distinct(terms))) AS (i, term)"
    )
    frequencies = entries.groupBy("term").agg(
        F.expr("count_if(i < n) AS occurrences"), F.expr("count_if(i >= n) AS n_docs")
    )
    return with_position(frequencies, "term", "feature").select(
        "term", "feature", "occurrences", "n_docs"
    )


def lexicon_entries(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per document and distinct term, with its count (``value``) and ``feature`` (null if unknown)."""
    feature_lookup = SkewAwareLookup(lexicon.select("term", "feature"), ["term"])
    entries = feature_lookup.prepare(to_bags(documents)).selectExpr(
        "* EXCEPT (terms, counts)", "inline(arrays_zip(terms, counts)) AS (term, value)"
    )
    return feature_lookup.join(entries).drop("term")


def to_lexicon_vectors(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``terms`` with ascending ``features`` and their ``counts``. Both are empty if no term is in the lexicon."""
    return (
        lexicon_entries(documents, lexicon)
        .groupBy(*documents.drop("terms").columns)
        .agg(
            F.expr(
                "sort_array(collect_list(IF(feature IS NULL, NULL, struct(feature, value)))) AS _entries"
            )
        )
        .selectExpr(
            "* EXCEPT (_entries)",
            "_entries.feature AS features",
            "_entries.value AS counts",
        )
    )


def score_with_lexicon(
    train_df: DataFrame, test_df: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Train and score using only the terms in ``lexicon``; ``matched`` counts their occurrences per test document.

    Every lexicon row counts as a feature, even if its ``term`` is null, duplicated or unseen. A document with no
    lexicon terms still contributes to the priors, and is scored by the priors alone.
    """
    terms = materialize(lexicon.selectExpr("term AS feature").dropna().distinct())
    counts = materialize(count_features(train_df))
    default_counts = terms.selectExpr("feature", "0L AS spam", "0L AS ham")
    lexicon_counts = merge_counts(
        counts.filter("feature IS NULL"), semi_join(counts, terms), default_counts
    )
    model = NaiveBayes.from_counts(materialize(lexicon_counts))
    classes = model.classes.withColumn("n_features", F.lit(lexicon.count()))
    return replace(model, classes=classes).score_with_matches(test_df)


def coverage_by_fold(documents: DataFrame, id_col: str) -> DataFrame:
    """Measure how well each fold is covered by the vocabulary of the other folds.

    Counts out-of-vocabulary (OOV) occurrences, OOV terms and fully OOV documents. ``id_col`` identifies a document.
    """
    documents = materialize(documents)
    in_one_fold = F.count("*").over(Window.partitionBy("feature")) == 1
    counts = materialize(
        count_features(documents, "fold").withColumn(
            "exclusive", in_one_fold & F.isnotnull("feature")
        )
    )
    fold_stats = counts.groupBy("fold").agg(
        F.expr("sum(IF(feature IS NULL, spam + ham, 0)) AS n_docs"),
        F.expr("sum(IF(feature IS NULL, 0, spam + ham)) AS occurrences"),
        F.expr("sum(IF(exclusive, spam + ham, 0)) AS unknown_occurrences"),
        F.expr("count_if(exclusive) AS unknown_terms"),
    )

    # Checking the first term rules out nearly every document, so only the remaining candidates are exploded.
    shared_terms = SkewAwareLookup(
        counts.filter("NOT exclusive")
        .selectExpr("feature", "true AS shared")
        .distinct(),
        ["feature"],
    )
    candidates = shared_terms.join(
        documents.selectExpr("*", "terms[0] AS feature")
    ).filter("shared IS NULL")
    oov_doc_counts = (
        shared_terms.join(
            shared_terms.prepare(candidates).selectExpr(
                id_col, "fold", "explode(terms) AS feature"
            )
        )
        .groupBy("fold", id_col)
        .agg(F.expr("count(shared) = 0 AS blind"))
        .groupBy("fold")
        .agg(F.expr("count_if(blind) AS blind_docs"))
    )
    return (
        fold_stats.join(oov_doc_counts, "fold", "left")
        .fillna(0, "blind_docs")
        .withColumn("coverage", F.expr("1 - unknown_occurrences / occurrences"))
    )
