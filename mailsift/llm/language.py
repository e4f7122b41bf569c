"""Compression-based language identification: label each text with the language whose dictionary compresses it best."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.arrays import iter_slices
from mailsift.llm.columns import hash_uniform, valid_utf8_text, with_struct_fields
from mailsift.operators.joins import (
    BROADCAST_BYTES_CONF,
    SkewAwareLookup,
    fits_broadcast,
)
from mailsift.session import materialize

UNDETERMINED = "und"
COMPRESSION_LEVEL = 5

# Compress texts in separate frames of this size. In longer frames, a text matches itself rather than the dictionary.
FRAME_BYTES = 4096

# Oversample because some texts will be duplicates or contain no letters.
OVERSAMPLING_FACTOR = 4

_LETTER_PATTERN = r"\p{L}"
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def fit_dictionaries(
    examples: DataFrame, passages: int = 1000, passage_chars: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` by sampling one passage from each of up to ``passages`` texts.

    Texts and passage offsets are selected by hash, so the result does not depend on row order or partitioning.
    Languages are returned in descending order of frequency. Rows with a null ``lang`` or no letters contribute no
    passages. Raises ``ValueError`` if the combined dictionaries exceed the broadcast size limit.
    """
    texts = examples.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).filter("lang IS NOT NULL")
    lang_counts = SkewAwareLookup(
        texts.groupBy("lang").agg(F.count("*").alias("n_texts")), ["lang"]
    )
    oversampled = (
        lang_counts.join(texts)
        .withColumn("draw", hash_uniform("text"))
        .filter(f"draw * n_texts < {OVERSAMPLING_FACTOR * passages}")
    )
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
        )
        + 1
    )
    passage = F.substring("text", start, passage_chars).alias("passage")
    candidates = (
        oversampled.filter(F.col("text").rlike(_LETTER_PATTERN))
        .select("lang", "n_texts", "draw", passage)
        .distinct()
    )

    window = Window.partitionBy("lang").orderBy("draw", "passage")
    sample = candidates.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= passages
    )
    content = F.expr("listagg(passage, ' ') WITHIN GROUP (ORDER BY place) AS content")
    dictionaries = materialize(sample.groupBy("lang", "n_texts").agg(content))
    if not fits_broadcast(dictionaries):
        raise ValueError(
            f"the dictionaries exceed {BROADCAST_BYTES_CONF}: raise it or take fewer passages"
        )
    rows = sorted(dictionaries.collect(), key=lambda row: (-row.n_texts, row.lang))
    return {row.lang: _normalize_texts(pa.array([row.content]))[0] for row in rows}


def with_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add or replace the ``closest``, ``margin``, ``score`` and ``language`` columns without a shuffle.

    ``closest`` is the language with the smallest compressed size, with ties broken by dictionary order. ``margin`` is
    the fraction of bytes it saves over the runner-up, or over compressing without a dictionary if only one is given.
    ``language`` equals ``closest``, or ``und`` if the margin is below ``min_margin``. ``score`` increases from 0
    towards 1 with the margin, and is 0.5 at that threshold.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``dictionaries`` is empty. Ids
    are not read, so null ids and duplicate rows pass through.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be above 0")
    languages = [*dictionaries, UNDETERMINED]
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages[:-1]]
    )

    @F.arrow_udf("closest string, margin double, score double, language string")
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(content) for content in broadcast_dictionaries.value
        ]
        for texts in batches:
            best_idx = np.full(len(texts), len(compressors))
            margins = np.zeros(len(texts))
            for row_slice in iter_slices(texts) if compressors else ():
                valid_idx = row_slice.start + np.flatnonzero(
                    pc.match_substring_regex(texts[row_slice], _LETTER_PATTERN)
                )
                best_idx[valid_idx], margins[valid_idx] = _find_best_compressor(
                    _normalize_texts(texts.take(valid_idx)), compressors
                )
            predicted_idx = np.where(margins >= min_margin, best_idx, len(compressors))
            labels = pa.array(languages)
            fields = [
                labels.take(best_idx),
                margins,
                margins / (margins + min_margin),
                labels.take(predicted_idx),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["closest", "margin", "score", "language"]
            )

    return with_struct_fields(docs, identify_language(valid_utf8_text()))


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and remove ASCII digits and punctuation, which carry little language signal."""
    return [
        text.translate(None, _IGNORED_BYTES)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _find_best_compressor(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best compressor for each text, and its margin over the runner-up."""
    candidates = (
        compressors if len(compressors) > 1 else [*compressors, _build_compressor(b"")]
    )
    frames_by_text = [
        [
            text[offset : offset + FRAME_BYTES]
            for offset in range(0, len(text), FRAME_BYTES)
        ]
        for text in texts
    ]
    sizes = np.array(
        [
            [
                sum(len(compressor.compress(frame)) for frame in frames)
                for frames in frames_by_text
            ]
            for compressor in candidates
        ]
    )
    best_idx = sizes[: len(compressors)].argmin(axis=0)
    is_best = np.arange(len(candidates))[:, None] == best_idx
    runner_up_sizes = np.where(is_best, np.inf, sizes).min(axis=0)
    return best_idx, np.maximum(
        1 - sizes[: len(compressors)].min(axis=0) / runner_up_sizes, 0
    )
