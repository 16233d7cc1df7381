"""Helpers for comparing results with each other and with their reference SQL queries."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
