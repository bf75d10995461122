"""Run DuckDB queries over a data directory and compare results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from playmart.expected import expected_sql

SQL = expected_sql()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values, repr(row)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, allowing for rounding in sums of doubles."""
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of the named reference query.

    The query may omit only the generated ID and JSON text columns.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(SQL[query_name])
        actual = df.drop(
            *{"songplay_id", "loaded_id", "row_json"}.difference(expected.columns)
        )
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual, expected.fetchall())
