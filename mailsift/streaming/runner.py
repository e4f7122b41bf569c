"""Shared helpers for the streaming jobs.

By default, a job processes all available data and returns. Given a trigger interval such as ``every="1 minute"``, it
polls for new files until its query is stopped. When restarted with the same ``output`` directory, it resumes from the
checkpoint stored there.

Each micro-batch is tokenised and scored with the same operators as the batch jobs, so stop lists and models can be of
any size. No job sets a watermark, because duplicates and reports can arrive arbitrarily late and must still be handled.
State therefore holds one ID per message and should use the RocksDB state store configured by
:func:`mailsift.session.build_session`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.vectors import HashingConfig
from mailsift.sources.models import (
    ModelSettings,
    load_model,
    get_model_versions,
    train_and_save,
)
from mailsift.sources.tables import MailData


def consume_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> None:
    """Pass each micro-batch to ``sink``. After a restart, a batch may be replayed with the same data."""
    writer = stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def load_or_train_model(
    data: MailData, output_dir: str, hashings: Sequence[HashingConfig] | None
) -> NaiveBayes:
    """Load the job's model, or train and save one on the full corpus on first run. Restarts need the same settings."""
    path = f"{output_dir}/model"
    settings = ModelSettings(data.stop_list, hashings)
    if get_model_versions(data.spark, path, settings).latest() is None:
        return train_and_save(data.documents(), path, settings)
    return load_model(data.spark, path)
