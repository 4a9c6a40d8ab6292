"""Assertions that compare results with expected rows or a job's reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shopmart.jobs import Job, get_reference_sql
from shopmart.sources.schemas import SCHEMAS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in ``source_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_flags = [value is None for value in row]
    return (
        null_flags,
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=2e-8)
    return found == expected


def _rows_match(found: tuple, expected: tuple) -> bool:
    return len(found) == len(expected) and all(map(_values_match, found, expected))


def assert_rows(result: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_match(*pair)
    ]
    assert not mismatches, f"found, expected: {mismatches[:3]}"
    assert len(actual_rows) == len(expected_rows)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type)


def assert_matches_sql(result: DataFrame, job: Job, source_dir: str) -> None:
    """Assert that the result's schema and rows match the job's reference SQL run in DuckDB."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        expected_types = [
            _to_spark_type(str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result, expected.fetchall())
