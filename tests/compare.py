"""Assertion helpers for order-independent row comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from mailsift.sources.tables import SCHEMAS
from mailsift.specification import load_job_sql


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    result: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance`` and other values exactly."""

    def get_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(collect_rows(result), key=get_sort_key)
    expected = sorted(map(tuple, expected), key=get_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    with duckdb.connect() as conn:
        # Disable spilling so a query that runs out of memory fails instead of filling the disk.
        conn.execute("SET temp_directory = ''")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(load_job_sql(job))
        assert result.columns == list(expected.columns)
        assert_rows_equal(result, expected.fetchall())
