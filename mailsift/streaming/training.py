"""Incremental model training from a stream of corpus changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.vectors import signed
from mailsift.session import resolve_output_dir
from mailsift.sources.corpus_store import CorpusStore
from mailsift.sources.models import ModelSettings, load_model
from mailsift.sources.tables import STOP_FILE, MailData
from mailsift.streaming.runner import consume_stream


def stream_train_model(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 1000,
    stop_file: str | None = STOP_FILE,
    every: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update a hashed model as files change, retracting deleted and relabelled mail, and return its parameters.

    A full model snapshot is saved after every micro-batch that changes anything, so other jobs can score with it.
    """
    data = MailData(spark, data_dir, stop_file)
    output_dir = resolve_output_dir(spark, output)
    store = CorpusStore(spark, f"{output_dir}/corpus_store")
    model_path = f"{output_dir}/model"
    settings = ModelSettings(data.stop_list, signed(width))
    store.create(data.texts("mail_files"), data.size("mail_files"))
    store.refresh_model(model_path, settings)

    def process_batch(changes: DataFrame, _: int) -> None:
        store.apply(changes)
        store.refresh_model(model_path, settings)

    consume_stream(
        data.stream("file_changes", files_per_batch), process_batch, output_dir, every
    )
    return (
        load_model(spark, model_path)
        .parameters()
        .select("label", "feature", "n_docs", "feature_sum", "log_theta")
    )
