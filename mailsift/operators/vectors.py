"""Feature hashing: convert documents to fixed-width sparse vectors.

A *vector* is a row with ``signed``, ``width``, ascending ``features`` and their non-zero ``counts``. The settings
are ordinary columns, so one table holds every width and one pass trains or scores them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.hashing import term_bucket, term_sign
from mailsift.functions.sparse import hashed_vectors, hashed_vectors_by_choice
from mailsift.operators.bounded import create_single_column_df

WIDTHS = (100, 300, 1000, 3000, 10000)
HASHING_COLUMNS = ("signed", "width")
LEXICON = "lexicon"
MODES = ("signed", "unsigned", LEXICON)


class HashingConfig(NamedTuple):
    """Feature hashing settings. If ``signed``, a bucket holds the absolute value of its occurrences' summed signs."""

    width: int
    signed: bool = True

    @property
    def name(self) -> str:
        return f"{'signed' if self.signed else 'unsigned'}_{self.width}"


def signed(*widths: int) -> list[HashingConfig]:
    """Return a signed hashing config for each width."""
    return [HashingConfig(width, True) for width in validate_widths(widths)]


def unsigned(*widths: int) -> list[HashingConfig]:
    """Return an unsigned hashing config for each width."""
    return [HashingConfig(width, False) for width in validate_widths(widths)]


def build_hashings(mode: str, widths: Iterable[int]) -> list[HashingConfig] | None:
    """Build a hashing config per width for the feature mode. Return None for lexicon mode, which has no width."""
    if mode not in MODES:
        raise ValueError(f"unknown feature mode {mode!r}, expected one of {MODES}")
    return (
        None
        if mode == LEXICON
        else [
            HashingConfig(width, mode == "signed") for width in validate_widths(widths)
        ]
    )


def hashed(mode: str, *widths: int) -> list[HashingConfig]:
    """Like :func:`build_hashings`, but raise ``ValueError`` for lexicon mode."""
    if mode == LEXICON:
        raise ValueError("this job needs hashed features: signed or unsigned")
    return build_hashings(mode, widths)


def validate_widths(widths: Iterable[int]) -> list[int]:
    """Return the distinct widths in ascending order. Raise ``ValueError`` if there are none or any is below 1."""
    distinct_widths = sorted(set(widths))
    if not distinct_widths or distinct_widths[0] < 1:
        raise ValueError(f"hash widths must be at least 1, got {distinct_widths}")
    return distinct_widths


def create_widths_df(spark: SparkSession, widths: Iterable[int]) -> DataFrame:
    """Create a DataFrame with one row per ``width``."""
    return create_single_column_df(spark, "width int", validate_widths(widths))


def config_name() -> Column:
    """Format a row's feature settings as a name such as ``signed_1000``, or ``lexicon`` if the width is null."""
    return F.expr(
        f"coalesce(concat(IF(signed, 'signed_', 'unsigned_'), string(width)), '{LEXICON}') AS config"
    )


def to_vectors(documents: DataFrame, hashings: Iterable[HashingConfig]) -> DataFrame:
    """Replace ``terms`` with one vector row per hashing config. Vectors whose values all cancel to zero are kept."""
    distinct_hashings = sorted(set(hashings))
    validate_widths(hashing.width for hashing in distinct_hashings)
    return documents.select(
        "*", F.inline_outer(hashed_vectors("terms", distinct_hashings))
    ).drop("terms")


def to_vectors_by_choice(
    documents: DataFrame, choice_col: str, hashings: Sequence[Iterable[HashingConfig]]
) -> DataFrame:
    """Like :func:`to_vectors`, but apply only ``hashings[n]`` to rows whose ``choice_col`` value is n."""
    vectors = hashed_vectors_by_choice(
        "terms", choice_col, [sorted(set(configs)) for configs in hashings]
    )
    return documents.select("*", F.inline_outer(vectors)).drop("terms")


def to_examples(
    documents: DataFrame, hashings: Iterable[HashingConfig] | None
) -> DataFrame:
    """Return the model input: hashed vectors, or the unchanged documents if ``hashings`` is None."""
    return documents if hashings is None else to_vectors(documents, hashings)


def get_hashings(df: DataFrame) -> list[HashingConfig]:
    """Collect the distinct hashing configs from a DataFrame of vectors or their feature counts."""
    return sorted(
        HashingConfig(*row)
        for row in df.select(*HashingConfig._fields).distinct().collect()
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per non-zero ``feature``, with its ``value``."""
    entries_expr = "inline(arrays_zip(features, CAST(counts AS array<bigint>))) AS (feature, value)"
    return vectors.selectExpr("* EXCEPT (features, counts)", entries_expr)


def vector_total() -> Column:
    """Return the sum of a vector's values."""
    return F.expr("aggregate(counts, 0L, (total, value) -> total + value)")


def to_dense_values() -> Column:
    """Convert a sparse vector to a dense array of length ``width``."""
    zero_padding_expr = (
        "array_repeat(0L, feature - coalesce(get(features, i - 1), -1) - 1)"
    )
    padded_values_expr = f"transform(features, (feature, i) -> concat({zero_padding_expr}, array(bigint(counts[i]))))"
    return F.expr(
        f"concat(flatten({padded_values_expr}), array_repeat(0L, width - coalesce(array_max(features), -1) - 1))"
    )


def with_hash_buckets(terms: DataFrame, widths: Iterable[int]) -> DataFrame:
    """Return one row per ``term`` and ``width``, with the term's hash bucket (``feature``) and ``sign``."""
    return terms.withColumn(
        "width", F.explode(F.lit(validate_widths(widths)))
    ).withColumns({"feature": term_bucket("term", "width"), "sign": term_sign("term")})
