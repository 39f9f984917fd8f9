"""Helpers for comparing Spark job output with DuckDB query results."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardlake.definitions import build_standalone_sql
from wardlake.sources.datasets import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the datasets in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a query that may use the cleaned tables and shared SQL definitions."""
    return run_sql(build_standalone_sql(query), data_dir)[1]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        f"{float(value):.8e}" for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-14)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches the query's columns (in order) and rows (in any order)."""
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert_rows_equal(df, rows)
