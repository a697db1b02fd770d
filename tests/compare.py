"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are no NaN values.
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error rarely affects row order."""

    def to_string(value: object) -> str:
        return str(
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        )

    non_float_keys = [
        (value is None, to_string(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order.

    Rows may be sequences or mappings. Mapping values are compared by position, not by key.
    """

    def sort_rows(rows: Iterable) -> list[tuple]:
        return sorted(
            (tuple(row.values() if isinstance(row, Mapping) else row) for row in rows),
            key=_sort_key,
        )

    actual_rows = sort_rows(
        collect_records(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run in DuckDB over ``data_dir``."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())
