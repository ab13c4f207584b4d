"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from costloom.layouts import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data folder."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        location = Path(folder, f"{name}.parquet")
        if location.exists():
            parquet_path = location / "*.parquet" if location.is_dir() else location
            conn.execute(f"CREATE VIEW {name} AS FROM '{parquet_path}'")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [value is None for value in row], float_keys


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"\n   got {left}\nwanted {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that `df` has the same columns, types and rows as the result of running `sql` on the data folder."""
    with connect(folder) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(collect_rows(df), expected.fetchall())
