"""Tokenization, term normalization and stop-word filtering.

A *token* is a maximal run of ASCII letters, digits and underscores. Its *term* is the lowercased token with one
trailing ``s`` removed. The token ``s`` therefore normalizes to the empty string, which is a valid term.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark's regular expressions these classes cover ASCII only, so accented letters separate tokens.
TOKEN_PATTERN = r"\w+"
SEPARATOR_PATTERN = r"\W+"


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Extract the raw tokens of a text in order. A null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def normalize_token(token_col: str) -> Column:
    """Lowercase the token in ``token_col`` and strip one trailing ``s``."""
    return F.expr(_normalize_token_sql(f"`{token_col}`"))


def parse_stop_words(line: Column | str) -> Column:
    """Split a line into stop words, preserving case and empty strings."""
    return F.split(line, SEPARATOR_PATTERN, -1)


def filter_stop_tokens(tokens_col: str, stop_words: Collection[str]) -> Column:
    """Remove exact stop-word matches from the array column ``tokens_col``, preserving order and duplicates."""
    return F.expr(_stop_word_filter_sql(f"`{tokens_col}`", stop_words))


def extract_filtered_terms(tokens_col: str, stop_words: Collection[str]) -> Column:
    """Convert the array column ``tokens_col`` to terms, removing stop words before and after normalization."""
    filtered_sql = _stop_word_filter_sql(f"`{tokens_col}`", stop_words)
    return F.expr(
        _stop_word_filter_sql(
            f"transform({filtered_sql}, token -> {_normalize_token_sql('token')})",
            stop_words,
        )
    )


def _normalize_token_sql(token: str) -> str:
    return f"lower(IF(endswith({token}, 's') OR endswith({token}, 'S'), left({token}, length({token}) - 1), {token}))"


def _stop_word_filter_sql(words_sql: str, stop_words: Collection[str]) -> str:
    # A SQL string sends the whole list to the JVM in one call, whereas ``isin`` needs several calls per word.
    in_list = ", ".join(
        "'" + word.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for word in sorted(stop_words)
    )
    return (
        f"filter({words_sql}, word -> word NOT IN ({in_list}))"
        if stop_words
        else words_sql
    )
