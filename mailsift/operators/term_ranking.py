"""Rank terms by importance to a class, a hash bucket or a single prediction. Ties are broken by term in byte order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.bernoulli import presence_counts
from mailsift.operators.joins import join_lookup
from mailsift.operators.naive_bayes import MARGIN_DECIMALS, TIE_TOLERANCE, NaiveBayes
from mailsift.operators.terms import count_terms
from mailsift.session import materialize


def top_terms_by_chi_square(documents: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` terms by Pearson's chi-square between term presence and label, with their ``rank``."""
    determinant = "double(spam) * (ham_docs - ham) - double(ham) * (spam_docs - spam)"
    marginal_product = "double(spam + ham) * (spam_docs + ham_docs - spam - ham) * spam_docs * ham_docs"
    scored = presence_counts(documents)[0].selectExpr(
        "feature",
        f"round(zeroifnull(try_divide((spam_docs + ham_docs) * pow({determinant}, 2), {marginal_product})), 6) AS chi_square",
    )
    return _top_k_with_rank(scored, [F.desc("chi_square"), F.asc("feature")], limit)


def top_terms_by_class_ratio(weights: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` terms per class (``side``) with the most extreme ratio of ``spam + 1`` to ``ham + 1``."""
    # Doubles cannot distinguish close ratios of large counts, so compute the quotient to 36 decimals by long division.
    scale = f"{10**18}BD"
    remainder = f"(spam + 1) % (ham + 1) * {scale}"
    numerators = ["(spam + 1)", remainder, f"bigint({remainder} % (ham + 1)) * {scale}"]
    quotient = ", ".join(f"{numerator} DIV (ham + 1)" for numerator in numerators)
    ratios = weights.selectExpr("*", f"struct({quotient}) AS _ratio")
    spam_terms = _top_k_with_rank(
        ratios, [F.desc("_ratio"), F.asc("feature")], limit
    ).withColumn("side", F.lit("spam"))
    ham_terms = _top_k_with_rank(
        ratios, [F.asc("_ratio"), F.asc("feature")], limit
    ).withColumn("side", F.lit("ham"))
    return spam_terms.unionByName(ham_terms).drop("_ratio")


def top_terms_by_contribution(
    model: NaiveBayes, documents: DataFrame, key_col: str, limit: int
) -> DataFrame:
    """Return each prediction with its top ``limit`` in-vocabulary terms and their ``rank``.

    Terms are ranked by absolute ``contribution`` to the margin. ``model`` must be a single model trained on lexicon
    features, and ``key_col`` names the column that identifies a document.
    """
    documents = materialize(documents)
    rank_window = Window.partitionBy(key_col).orderBy(
        F.round(F.abs("contribution"), MARGIN_DECIMALS).desc(), "term"
    )
    top_contributions = (
        join_lookup(
            count_terms(documents),
            model.weights().selectExpr("feature AS term", "weight"),
            ["term"],
        )
        .filter("weight IS NOT NULL")
        .selectExpr(
            key_col,
            "term",
            f"IF(abs(cnt * weight) <= {TIE_TOLERANCE}, 0, cnt * weight) AS contribution",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= limit)
    )
    return top_contributions.join(
        model.score(documents).filter("margin IS NOT NULL").hint("merge"), key_col
    )


def top_terms_per_bucket(terms: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` terms by ``occurrences`` in each hash bucket, with their ``rank``.

    ``terms`` must already have buckets assigned. Spark applies the limit in each task before the shuffle, so a large
    bucket is never shuffled in full.
    """
    rank_window = Window.partitionBy("width", "feature").orderBy(
        F.desc("occurrences"), "term"
    )
    return terms.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= limit
    )


def _top_k_with_rank(
    df: DataFrame, sort_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``. Each task emits only its local top ``limit`` rows."""
    return (
        df.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_cols)))
    )
