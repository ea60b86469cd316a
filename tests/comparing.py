"""Helpers for comparing Spark results with expected rows or a DuckDB query."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from casemart.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that rows match within float tolerance, ignoring order unless ``ordered`` is set."""
    actual_rows = collect_rows(actual)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for index, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        is_equal = left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
        assert is_equal, f"Row {index} is {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query, in order if it ends with ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes == list(zip(result.columns, types))
        ordered = query.strip().splitlines()[-1].startswith("ORDER BY")
        assert_rows_equal(actual, result.fetchall(), ordered=ordered)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    """Return a key that sorts nulls first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
