"""Persistence for naive Bayes models.

A model is stored as feature counts, which fully determine it, allow smoothing to be chosen at load time and support
incremental updates. The stop words and hashing configs are stored alongside the counts, because the counts are only
valid under the settings that produced them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.counts import count_features
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.terms import StopList
from mailsift.operators.vectors import HashingConfig, to_examples
from mailsift.sources.versions import VersionedTable


@dataclass(frozen=True)
class ModelSettings:
    """Feature extraction settings for a model. If ``hashings`` is None, the features are exact terms."""

    stop_list: StopList
    hashings: Sequence[HashingConfig] | None = None

    @cached_property
    def notes(self) -> dict:
        """The settings as JSON-serialisable metadata. A DataFrame stop list is identified by a digest of its words."""
        if isinstance(self.stop_list, DataFrame):
            stop_words = self.stop_list.selectExpr(
                "concat(count(*), '-', hex(bit_xor(xxhash64(word))))"
            ).first()[0]
        else:
            stop_words = sorted(set(self.stop_list))
        hashings = (
            None
            if self.hashings is None
            else [list(hashing) for hashing in sorted(set(self.hashings))]
        )
        return {"stop words": stop_words, "hashings": hashings}


def get_model_versions(
    spark: SparkSession, path: str, settings: ModelSettings
) -> VersionedTable:
    """Return the versioned counts table for incremental updates. Raise ValueError if its stored settings differ."""
    versions = VersionedTable(spark, path)
    if versions.latest() is not None:
        stored_metadata = _read_model_metadata(versions)
        if mismatched := [
            name
            for name, value in settings.notes.items()
            if stored_metadata[name] != value
        ]:
            raise ValueError(
                f"the model at {path} was made with other {' and '.join(mismatched)}; use a new folder"
            )
    return _versions_with_settings(spark, path, settings)


def save_model(
    counts: DataFrame, path: str, settings: ModelSettings, smoothing: float = 1.0
) -> NaiveBayes:
    """Publish the counts as the latest model version at ``path`` and return the saved model."""
    return NaiveBayes.from_counts(
        _versions_with_settings(counts.sparkSession, path, settings).publish(counts),
        smoothing,
    )


def train_and_save(
    documents: DataFrame, path: str, settings: ModelSettings, smoothing: float = 1.0
) -> NaiveBayes:
    """Train and save a model, and return the saved copy. ``documents`` must be tokenised with the same stop list."""
    return save_model(
        count_features(to_examples(documents, settings.hashings)),
        path,
        settings,
        smoothing,
    )


def load_model(
    spark: SparkSession, path: str, smoothing: float = 1.0, width: int | None = None
) -> NaiveBayes:
    """Load the latest models saved at ``path``, optionally filtered to a single ``width``."""
    counts = VersionedTable(spark, path).read()
    if width is not None:
        counts = counts.filter(F.col("width") == width)
        if counts.isEmpty():
            raise ValueError(f"no model of width {width} is saved at {path}")
    return NaiveBayes.from_counts(counts, smoothing)


def load_settings(spark: SparkSession, path: str) -> ModelSettings:
    """Load the settings of the latest models saved at ``path``."""
    metadata = _read_model_metadata(VersionedTable(spark, path))
    stop_words = metadata["stop words"]
    hashings = metadata["hashings"]
    return ModelSettings(
        (
            _get_stop_word_versions(spark, path, stop_words).read()
            if isinstance(stop_words, str)
            else frozenset(stop_words)
        ),
        None if hashings is None else [HashingConfig(*hashing) for hashing in hashings],
    )


def _versions_with_settings(
    spark: SparkSession, path: str, settings: ModelSettings
) -> VersionedTable:
    if isinstance(settings.stop_list, DataFrame):
        table = _get_stop_word_versions(spark, path, settings.notes["stop words"])
        if table.latest() is None:
            table.publish(settings.stop_list)
    return VersionedTable(spark, path, settings.notes)


def _get_stop_word_versions(
    spark: SparkSession, path: str, digest: str
) -> VersionedTable:
    return VersionedTable(spark, f"{path}/stop_words/{digest}")


def _read_model_metadata(versions: VersionedTable) -> dict:
    metadata = versions.stored_notes()
    if metadata is None:
        raise ValueError(
            f"the model at {versions.path} was saved without its settings; train it again"
        )
    return metadata
