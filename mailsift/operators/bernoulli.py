"""Bernoulli naive Bayes: classify documents by term presence or absence, ignoring term frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.counts import count_features
from mailsift.operators.joins import SkewAwareLookup, join_lookup
from mailsift.operators.naive_bayes import with_prediction, prior_log_odds_sql
from mailsift.session import materialize


def presence_counts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``spam`` and ``ham`` document frequencies of each term, and a single row of class sizes.

    The class sizes, ``spam_docs`` and ``ham_docs``, are also added to every term's row.
    """
    counts = materialize(
        count_features(documents.withColumn("terms", F.array_distinct("terms")))
    )
    class_sizes = counts.filter("feature IS NULL").selectExpr(
        "spam AS spam_docs", "ham AS ham_docs"
    )
    return (
        join_lookup(counts.filter("feature IS NOT NULL"), class_sizes, []),
        class_sizes,
    )


def score_bernoulli(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Score the test documents with Bernoulli naive Bayes, using add-one smoothing.

    The log-odds of absent terms are summed once into a baseline: the margin of a document with no known terms.
    Each document then adjusts the baseline only for the terms it contains.
    """
    counts, class_sizes = presence_counts(train_df)
    absent_sql = (
        "log1p(-(spam + 1) / (spam_docs + 2)) - log1p(-(ham + 1) / (ham_docs + 2))"
    )
    present_sql = "ln((spam + 1) / (spam_docs + 2)) - ln((ham + 1) / (ham_docs + 2))"
    baseline = join_lookup(
        class_sizes, counts.selectExpr(f"sum({absent_sql}) AS _absent"), []
    ).selectExpr(f"{prior_log_odds_sql(1)} + _absent AS _baseline")

    weight_lookup = SkewAwareLookup(
        counts.selectExpr("feature", f"{present_sql} - ({absent_sql}) AS _weight"),
        ["feature"],
    )
    id_cols = test_df.drop("terms").columns
    terms = weight_lookup.prepare(test_df).selectExpr(
        *id_cols, "explode(array_distinct(terms)) AS feature"
    )
    evidence = (
        weight_lookup.join(terms)
        .groupBy(*id_cols)
        .agg(F.expr("zeroifnull(sum(_weight)) AS _evidence"))
    )
    scored = join_lookup(evidence, baseline, []).filter("_baseline IS NOT NULL")
    return with_prediction(
        scored.selectExpr(*id_cols, "_baseline + _evidence AS margin")
    )
