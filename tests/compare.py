"""Helpers for comparing job output with independently computed expected rows."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from bidwright import statements


@cache
def _get_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `folder` and the shared views, and return its rows."""
    return _get_connection(folder).execute(statements.expand_query(sql)).fetchall()


def load_unit_vectors(folder: str, view: str) -> tuple[list[str], np.ndarray]:
    """Return the sorted ids of a view's non-zero vectors and a matrix of those vectors, L2-normalized."""
    rows = sorted(query(folder, f"SELECT * FROM {view} WHERE norm(vec) > 0"))
    matrix = np.array([vector for _, vector in rows]).reshape(-1, 10)
    return [vector_id for vector_id, _ in rows], matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )


def assert_matches_statement(result: DataFrame, name: str, folder: str) -> None:
    cursor = _get_connection(folder).execute(statements.load_statement(name))
    columns = [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row
        ), f"{row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _order(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact_keys, [_to_sort_key(value) for value in row]


def _to_sort_key(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_to_sort_key, value))
    return f"{round(value, 6) + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
