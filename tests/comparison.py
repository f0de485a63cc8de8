"""Compare results with each other, or with SQL that DuckDB runs over a folder of extracts."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orthoweave.sources.extracts import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_query(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with a view for every table in the folder."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, converting lists and structs to tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row)
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_query(folder, sql)
    assert actual.column_names == expected.column_names
    if not _are_identical(actual, expected):
        assert_same_rows(actual, expected)


def _are_identical(actual: pa.Table, expected: pa.Table) -> bool:
    """Check for exact equality, as a fast path for large tables without nested types."""
    types = actual.schema.types
    if types != expected.schema.types or any(map(pa.types.is_nested, types)):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    """Round doubles and sort by them last, so floating-point error does not reorder rows."""
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_doubles = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return repr(exact_values), repr(rounded_doubles)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return actual == wanted
