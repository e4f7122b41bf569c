"""Deduplication of records that may arrive more than once or out of order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order_by`` expressions.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols_sql = ", ".join(
        f"`{column}`" for column in df.columns if column not in keys
    )
    latest = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the integer ``key`` column, assuming that rows with the same key are identical.

    On a stream, every key is kept in state indefinitely, since a duplicate may arrive arbitrarily late.
    """
    return (
        deduplicate_within_batches(df, key) if df.isStreaming else df
    ).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Stateful streaming operators have no map-side combine, so all duplicates of a row would be shuffled to one
    task. This step limits that to one row per key and batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch.column(key).to_numpy(), return_index=True)[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
