"""Helpers for comparing job output with reference SQL or with expected rows computed in Python."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.plans.plain_sql import get_job_sql, prepend_shared_definitions
from paireval.sources.tables import SCHEMAS

Rows = list[dict[str, Any]]


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_reference_sql(job: Callable, data_dir: str) -> Rows:
    """Run the job's reference SQL in DuckDB against the tables in ``data_dir``."""
    return _run_duckdb_query(get_job_sql(job), data_dir)


def query(sql: str, data_dir: str) -> Rows:
    """Run a query in DuckDB with the shared SQL definitions prepended."""
    return _run_duckdb_query(prepend_shared_definitions(sql), data_dir)


def assert_same_rows(
    actual: DataFrame | Rows, expected: Iterable[dict[str, Any]]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def _run_duckdb_query(sql: str, data_dir: str) -> Rows:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(sql)).to_pylist()


def _sort_key(row: dict[str, Any]) -> list[str]:
    def normalize(value: Any) -> str:
        if isinstance(value, list):
            return str([normalize(element) for element in value])
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return (
            f"{round(value, 5) + 0.0:.5f}" if isinstance(value, float) else repr(value)
        )

    return [normalize(value) for value in row.values()]


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
