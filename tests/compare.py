"""Assertions for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from roadpulse.sources.fleet import TABLE_SCHEMAS, table_path

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{table_path(data_dir, table_name)}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the columns, types and rows match the query result, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        actual_types = [
            _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in actual_df.dtypes
        ]
        assert actual_types == [str(dtype) for dtype in expected.types]
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with 1e-9 float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_reprs, [
        math.inf if math.isnan(value) else value for value in floats
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
