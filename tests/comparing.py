"""Assertion helpers that compare results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tenderlake.sql_statements import expand_macros

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}', union_by_name = true)"
        )
    return connection.execute(sql)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Expand the library's ``@`` macros in a SQL statement, run it and return its rows."""
    return run_sql(expand_macros(sql), data_dir).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same schema and rows as the result of the SQL statement."""
    cursor = run_sql(sql, data_dir)
    actual_schema = [
        (name, _DUCKDB_TYPES[data_type]) for name, data_type in actual_df.dtypes
    ]
    assert actual_schema == [
        (name, str(data_type)) for name, data_type, *_ in cursor.description
    ]
    assert_same_rows(actual_df, cursor.fetchall())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (index, float(f"{value:.9g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
