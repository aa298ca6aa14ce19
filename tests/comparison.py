"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill.sources.capture import CAPTURED_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the captured tables registered as views."""
    with duckdb.connect() as connection:
        for name in CAPTURED_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as tuples."""
    return list(zip(*[column.to_pylist() for column in run_sql(sql, data_dir).columns]))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result.

    Row order is ignored, and floating-point values are compared with a tolerance.
    """
    try:
        assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))
    except AssertionError as error:
        error.add_note(f"in the capture {data_dir}")
        raise


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match, using the same rules as ``assert_matches_sql``."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
