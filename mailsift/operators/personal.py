"""Per-owner spam models with a shared fallback model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.counts import pool_counts, count_features
from mailsift.operators.joins import SkewAwareLookup
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.session import materialize


def score_by_owner(
    train_df: DataFrame, test_df: DataFrame, owner_col: str
) -> DataFrame:
    """Score each test document with its owner's model, falling back to the shared model.

    The ``model`` column records which was used: ``own`` or ``shared``. ``owner_col`` must name an integer column. An
    owner gets a model if their training documents include both spam and ham. All models are stored in one counts table
    partitioned by term, so neither one very large owner nor millions of small ones need special handling.
    """
    counts = materialize(count_features(train_df, owner_col))
    owner_counts = counts.filter(F.isnotnull(owner_col)).withColumn(
        "model", F.lit("own")
    )
    shared_counts = materialize(pool_counts(counts, owner_col)).selectExpr(
        "*", "'shared' AS model", "0L AS _owner"
    )
    models = NaiveBayes.from_counts(
        owner_counts.withColumnRenamed(owner_col, "_owner").unionByName(shared_counts)
    )

    owner_lookup = SkewAwareLookup(
        owner_counts.filter("feature IS NULL AND spam > 0 AND ham > 0").select(
            owner_col, "model"
        ),
        [owner_col],
    )
    assigned = owner_lookup.join(owner_lookup.prepare(test_df)).withColumns(
        {
            "_owner": F.expr(f"IF(model IS NULL, 0L, `{owner_col}`)"),
            "model": F.expr("coalesce(model, 'shared')"),
        }
    )
    return models.score(assigned).drop("_owner")
