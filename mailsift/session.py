"""Spark session setup, and shared storage for checkpoints and outputs that must survive executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

log = logging.getLogger(__name__)

_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in externally created sessions."""
    return (
        SparkSession.builder.appName("mailsift")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    The directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="mailsift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if set, otherwise a unique path under the checkpoint directory."""
    output_dir = (
        output.rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/mailsift-{uuid.uuid4().hex}"
    )
    log.info("writing to %s", output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to avoid recomputation or truncate its lineage.

    DataFrames already materialized by this function are returned unchanged, so operators can call it on any input.
    """
    if df in _materialized:
        return df
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    _materialized.add(checkpointed)
    return checkpointed
