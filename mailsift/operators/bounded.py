"""Helpers for small DataFrames: create them from literals and collect them with a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the plan and avoids a Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def create_single_column_df(
    spark: SparkSession, schema: str, values: Iterable
) -> DataFrame:
    """Create a small single-column DataFrame from local values."""
    return create_literal_df(spark, schema, [(value,) for value in values])


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None
