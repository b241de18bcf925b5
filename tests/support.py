"""Helpers to collect results and compare them regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.sources.tables import TABLE_SCHEMAS


def arrow_to_rows(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to row dictionaries, with timestamps in UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return arrow_to_rows(df.toArrow())


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        tuple(row.values()) for row in collect_rows(df.select(*columns or ["*"]))
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_non_float_sort_key)
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _non_float_sort_key(row: dict) -> list[str]:
    return [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(found, dict) and isinstance(expected, dict):
        return found.keys() == expected.keys() and all(
            _values_match(found[k], expected[k]) for k in found
        )
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected
