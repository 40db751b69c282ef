"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wagecurve.sources.dataset import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-8
ABSOLUTE_TOLERANCE = 1e-11


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_get_base_type, actual.schema)) == list(
        map(_get_base_type, expected.schema)
    )
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.cast(_make_nullable(actual.schema)))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, such as {unmatched[0]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_base_type(column: pa.Field) -> str:
    return str(column.type).split("[")[0]


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([column.with_nullable(True) for column in schema])


def _row_sort_key(row: tuple) -> tuple:
    """Sort by exact values, then rounded floats, so floating-point noise does not affect order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        (i, float(f"{value:.5e}"))
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right
