"""Test helpers for comparing results and running SQL against a data directory."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table | Iterable[tuple]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-7) -> None:
    """Compare two results as multisets. NaN equals NaN, and other floats may differ by the tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for actual_row, expected_row in zip(left, right, strict=False):
        assert _rows_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}; {len(left)} and {len(right)} rows"
    assert len(left) == len(
        right
    ), f"unmatched rows: {(left[len(right) :] + right[len(left) :])[:3]}"


def _sorted_rows(result: Result) -> list[tuple]:
    rows = to_records(result) if isinstance(result, DataFrame | pa.Table) else result
    return sorted((tuple(_flatten(row)) for row in rows), key=_sort_key)


def _flatten(value: object) -> Iterable:
    if isinstance(value, dict | list | tuple):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _flatten(item)
    else:
        yield value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error only affects the order of otherwise equal rows."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _rows_close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    def values_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float | int):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    return len(actual) == len(expected) and all(map(values_close, actual, expected))
