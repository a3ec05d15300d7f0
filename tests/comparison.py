"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result matches the query's column names, column types and rows."""
    expected = run_sql(query, data_dir)
    assert _column_types(result) == _column_types(expected)
    assert_same_rows(result, expected)


def assert_same_rows(actual: DataFrame | pa.Table | Iterable, expected: object) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in r)
        for r in rows
    )
    return sorted(utc_rows, key=_sort_key)


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:z.6f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
