"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace, equivalent to \s in Java regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"

MAX_RANK = 2**63 - 1
ROW_KEY = ["rank", "version"]
WIDE_HASH_COLUMNS = ["high", "low"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def rank() -> Column:
    """Return ``doc_id`` as a null-safe join and sort key, mapping null to the maximum long."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def rank_to_doc_id(rank_col: Column | str) -> Column:
    """Convert a :func:`rank` back to its ``doc_id``."""
    return F.nullif(rank_col, F.lit(MAX_RANK))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which identify a row by its id and text hash."""
    return [rank().alias("rank"), F.xxhash64(text_or_empty()).alias("version")]


def wide_hash(value: Column | str) -> list[Column]:
    """Return a 128-bit hash as ``WIDE_HASH_COLUMNS``. A 64-bit hash would have collisions at 10^12 values."""
    return [
        F.xxhash64(F.lit(seed), value).alias(name)
        for seed, name in enumerate(WIDE_HASH_COLUMNS)
    ]


def hash_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2**52


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input in a ``row`` struct to avoid name collisions with operator columns."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def unpack_row_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any fields of the same name."""
    fields = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            fields | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name.

    A generator is evaluated only once, whereas Catalyst inlines a projection into every filter that references it.
    """
    generated_df = docs.select(F.struct("*").alias("row"), F.inline(F.array(struct)))
    return unpack_row_with_results(
        generated_df, **{name: F.col(name) for name in generated_df.columns[1:]}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A direct reference in a lambda is evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""
    top_bit = F.log2(F.size(sorted_array) + 1).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance)
