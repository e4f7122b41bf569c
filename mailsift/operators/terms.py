"""Text preprocessing: tokenisation, stop word removal and term counting.

A *document* is a row whose ``terms`` column lists at least one term, in text order and including duplicates. Each
email remains a single row from the scan onwards, so preprocessing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import (
    TOKEN_PATTERN,
    parse_stop_words,
    normalize_token,
    extract_filtered_terms,
    tokenize,
    filter_stop_tokens,
)
from mailsift.operators.bounded import collect_if_small
from mailsift.operators.joins import SkewAwareLookup, join_lookup
from mailsift.session import materialize

MAX_INLINE_STOP_WORDS = 20_000

# An in-memory collection, or a DataFrame of distinct ``word`` values if there are too many to inline in a query plan.
StopList = Collection[str] | DataFrame


def split_stop_lines(lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one row per ``word``."""
    return lines.withColumn("word", F.explode(parse_stop_words("line_text"))).drop(
        "line_text"
    )


def build_stop_list(lines: DataFrame) -> StopList:
    """Build a stop list from the ``line_text`` values, collecting it to the driver if it is small enough."""
    words = split_stop_lines(lines.select("line_text")).distinct()
    collected_rows = collect_if_small(words, MAX_INLINE_STOP_WORDS)
    return (
        words
        if collected_rows is None
        else frozenset(row.word for row in collected_rows)
    )


def explode_tokens(
    mails: DataFrame, text: str = "contents", pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Explode the text into one row per ``token``, with its 0-based ``position`` and normalised ``term``."""
    tokens = mails.select(
        "*", F.posexplode(tokenize(text, pattern)).alias("position", "token")
    )
    return tokens.withColumn("term", normalize_token("token")).drop(text)


def drop_stop_words(
    mails: DataFrame,
    stop_list: StopList = (),
    text: str = "contents",
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """Add a ``terms`` column with stop words removed, and count the removals.

    A token is dropped if its raw form (``dropped_tokens``) or its normalised term (``dropped_terms``) is in the stop
    list. The list itself is not normalised: with only ``this`` listed, ``This`` is kept as ``thi``.
    """
    tokenized = mails.withColumn("_tokens", tokenize(text, pattern))
    if isinstance(stop_list, DataFrame):
        return _drop_stop_words_by_join(tokenized, stop_list)
    term_cols = {
        "terms": extract_filtered_terms("_tokens", stop_list),
        "_kept": F.size(filter_stop_tokens("_tokens", stop_list)),
    }
    return tokenized.withColumns(term_cols).selectExpr(
        "* EXCEPT (_tokens, _kept)",
        "bigint(size(_tokens) - _kept) AS dropped_tokens",
        "bigint(_kept - size(terms)) AS dropped_terms",
    )


def with_terms(
    mails: DataFrame,
    stop_list: StopList = (),
    text: str = "contents",
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """Add a ``terms`` array, possibly empty, to every email."""
    return drop_stop_words(mails, stop_list, text, pattern).drop(
        "dropped_tokens", "dropped_terms"
    )


def to_documents(
    mails: DataFrame,
    stop_list: StopList = (),
    text: str = "contents",
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """Replace the text column with ``terms``, dropping emails that have no terms."""
    # A plain filter would be pushed below the projection, and every text would be tokenised twice.
    return with_terms(mails, stop_list, text, pattern).selectExpr(
        f"* EXCEPT (`{text}`, terms)",
        "explode(filter(array(terms), found -> size(found) > 0)) AS terms",
    )


def to_documents_by_stop_list(
    mails: DataFrame, stop_lists: Sequence[StopList], text: str = "contents"
) -> DataFrame:
    """Build documents for each stop list, recording the list's index in ``stop_list``.

    The text is scanned once if all stop lists are in memory.
    """
    if any(isinstance(stop_list, DataFrame) for stop_list in stop_lists):
        document_dfs = (
            to_documents(mails, stop_list, text) for stop_list in stop_lists
        )
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("stop_list", F.lit(i)) for i, df in enumerate(document_dfs)),
        )
    terms_by_stop_list = F.array(
        *(extract_filtered_terms("_tokens", stop_list) for stop_list in stop_lists)
    )
    return (
        mails.withColumn("_tokens", tokenize(text))
        .select("*", F.posexplode(terms_by_stop_list).alias("stop_list", "terms"))
        .drop(text, "_tokens")
        .filter("size(terms) > 0")
    )


def to_bags(documents: DataFrame) -> DataFrame:
    """Convert documents to bags of words: distinct ``terms`` in byte order, with a parallel ``counts`` array."""
    run_boundaries_expr = "filter(sequence(0, size(_sorted)), i -> NOT get(_sorted, i - 1) <=> get(_sorted, i))"
    return (
        documents.selectExpr("* EXCEPT (terms)", "sort_array(terms) AS _sorted")
        .selectExpr("*", f"{run_boundaries_expr} AS _ends")
        .selectExpr(
            "* EXCEPT (_sorted, _ends)",
            "transform(slice(_ends, 2, size(_ends)), stop -> _sorted[stop - 1]) AS terms",
            "transform(slice(_ends, 2, size(_ends)), (stop, i) -> bigint(stop - _ends[i])) AS counts",
        )
    )


def from_bags(bags: DataFrame) -> DataFrame:
    """Convert bags of words back to documents. Only term order is lost, which no model uses."""
    terms_expr = (
        "flatten(zip_with(terms, counts, (term, n) -> array_repeat(term, int(n))))"
    )
    return bags.selectExpr("* EXCEPT (terms, counts)", f"{terms_expr} AS terms")


def count_terms(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term`` in the document, with its count ``cnt``."""
    return to_bags(documents).selectExpr(
        "* EXCEPT (terms, counts)", "inline(arrays_zip(terms, counts)) AS (term, cnt)"
    )


def _drop_stop_words_by_join(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    mails_with_id = materialize(
        tokenized.withColumn("_mail", F.monotonically_increasing_id())
    )
    tokens = mails_with_id.selectExpr(
        "_mail", "posexplode_outer(_tokens) AS (position, token)"
    )
    tokens = join_lookup(
        tokens,
        stop_words.selectExpr("word AS token", "true AS token_listed"),
        ["token"],
    )
    term_lookup = SkewAwareLookup(
        stop_words.selectExpr("word AS term", "true AS term_listed"), ["term"]
    )
    tokens = term_lookup.join(
        term_lookup.prepare(tokens.withColumn("term", normalize_token("token")))
    )
    retained_term_expr = (
        "IF(token IS NULL OR token_listed OR term_listed, NULL, struct(position, term))"
    )
    terms_by_mail = tokens.groupBy("_mail").agg(
        F.expr(f"sort_array(collect_list({retained_term_expr})).term AS terms"),
        F.expr("count(token_listed) AS dropped_tokens"),
        F.expr("count_if(token_listed IS NULL AND term_listed) AS dropped_terms"),
    )
    return mails_with_id.join(terms_by_mail.hint("merge"), "_mail").drop(
        "_mail", "_tokens"
    )
