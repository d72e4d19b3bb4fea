"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from datetime import UTC

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotewell.schemas import TABLE_SCHEMAS


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with database(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system or session time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_column_to_list(column) for column in result.columns))
    return sorted((tuple(row) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(
                expected_row
            ), f"{actual_row} != {expected_row}"
            assert all(
                _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(expected)
    assert_same_rows(table, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        naive = column.cast(pa.timestamp("us")).to_numpy().tolist()
        return [value and value.replace(tzinfo=UTC) for value in naive]
    return column.to_pylist()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point noise cannot change the row order."""
    exact, inexact = [], []
    for index, value in enumerate(row):
        if isinstance(value, float):
            inexact.append(
                (index, math.isnan(value), 0 if math.isnan(value) else value)
            )
        elif value is not None:
            exact.append((index, value))
    return exact, inexact


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-9) or (
        math.isnan(a) and math.isnan(b)
    )
