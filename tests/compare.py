"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimcast.sources.schemas import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def _ordered_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so numerical noise does not affect the order."""
    exact_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    float_indices = [i for i in range(table.num_columns) if i not in exact_indices]

    def sort_key(row: tuple) -> tuple:
        values = [row[i] for i in exact_indices] + [
            row[i] and float(f"{row[i]:.7g}") for i in float_indices
        ]
        return tuple((0,) if value is None else (1, value) for value in values)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared to nine significant digits.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_ordered_rows(actual), _ordered_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_table(actual.toArrow(), run_sql(statement, data_dir))
