"""Line-level deduplication: remove lines that already appear in an earlier document.

Only line hashes are sorted. The result is a run-length encoded bitmap per document, which can be stored and applied
to the text later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.columns import (
    ROW_KEY,
    WHITE_SPACE,
    WIDE_HASH_COLUMNS,
    to_keyed_rows,
    let,
    row_key,
    text_or_empty,
    wide_hash,
    unpack_row_with_results,
)
from mailsift.session import materialize

MIN_KEY_CHARS = 10
SALTS_PER_PARTITION = 4


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``ROW_KEY`` and ``keep`` (the runs of lines to retain) for each document that has lines to drop.

    The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. Lines whose key has at
    least ``min_chars`` code points are kept only in the smallest ``doc_id`` with that key, which keeps every
    occurrence. Rows with the same id are therefore not deduplicated against each other. Null ids sort last.
    """
    lines = materialize(_hash_eligible_lines(docs, min_chars))
    n_salts = SALTS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    # To avoid skew from very common lines, deduplicate within each salt first, then deduplicate the rest globally.
    salted_flags = materialize(
        _flag_duplicate_lines(
            lines.withColumn("salt", F.pmod(F.xxhash64("rank"), F.lit(n_salts))), "salt"
        )
    )
    global_flags = _flag_duplicate_lines(salted_flags.filter(~F.col("later")))
    duplicates = salted_flags.filter("later").unionByName(global_flags.filter("later"))

    dropped_positions = duplicates.groupBy(*ROW_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    return dropped_positions.select(
        *ROW_KEY, _runs_between(F.col("gaps"), F.col("n_lines")).alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to the kept lines, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Rows without a bitmap keep their text unchanged. A null text stays null and counts as one empty line.
    """
    joined = to_keyed_rows(docs).join(bitmaps.hint("shuffle_hash"), ROW_KEY, "left")
    text, keep_runs = F.col("row.text"), F.col("keep")

    def concat_kept_lines(lines: Column) -> Column:
        return F.concat_ws(
            "\n",
            F.flatten(
                F.transform(
                    keep_runs, lambda run: F.slice(lines, run.start + 1, run.length)
                )
            ),
        )

    n_lines = (
        F.zeroifnull(
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        ).cast("long")
        + 1
    )
    n_kept = F.aggregate(keep_runs, F.lit(0), lambda acc, run: acc + run.length)
    return unpack_row_with_results(
        joined,
        text=F.when(keep_runs.isNull(), text).otherwise(
            let(F.split(text, "\n"), concat_kept_lines)
        ),
        n_lines=n_lines,
        n_dropped=F.zeroifnull(n_lines - n_kept),
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Drop duplicate lines using :func:`build_keep_bitmaps`. Documents with no lines left are kept with empty text."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _hash_eligible_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Normalize and hash the lines that are long enough to be deduplicated."""
    split_docs = docs.select(
        *row_key(), F.split(text_or_empty(), "\n").alias("lines")
    ).withColumn("n_lines", F.size("lines"))
    lines = split_docs.select(
        *ROW_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    eligible = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    normalized = eligible.withColumn("key", _ascii_lower(F.col("line")))
    return normalized.select(*wide_hash("key"), *ROW_KEY, "position", "n_lines")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but changes other letters too, so it is used only on ASCII text."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _flag_duplicate_lines(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Add a ``later`` flag marking lines whose hash appears in an earlier document with the same ``extra_keys``.

    The window reuses the range partitioning and sort order.
    """
    partition_keys = [*WIDE_HASH_COLUMNS, *extra_keys]
    sorted_lines = lines.repartitionByRange(*partition_keys).sortWithinPartitions(
        *partition_keys, "rank", "position"
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("rank", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_lines.withColumn(
        "later", F.col("rank") > F.first("rank").over(window)
    )


def _runs_between(zero_positions: Column, length: Column) -> Column:
    """Run-length encode a bitmap's ones as (``start``, ``length``) structs, given its ascending ``zero_positions``."""
    runs = F.zip_with(
        F.array_prepend(zero_positions, -1),
        F.array_append(zero_positions, length),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
