"""Helpers for comparing results as multisets of rows, with a tolerance for doubles only."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.sources.snapshot import TABLES


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Using Arrow keeps timestamps in UTC regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, snapshot: str) -> pa.Table:
    """Run a SQL query in DuckDB against views of a snapshot's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(snapshot, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    extra = actual[len(expected) :]
    missing = expected[len(actual) :]
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot: str) -> None:
    """Assert that a DataFrame's columns, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, snapshot)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-6)
    return one == other


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding differences cannot misalign rows."""
    exact_keys = [(value is not None, value) for value in map(_mask_float, row)]
    float_keys = [
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    ]
    return exact_keys, float_keys


def _mask_float(value: object) -> object:
    return 0 if isinstance(value, float) else value
