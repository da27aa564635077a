"""Helpers for comparing Spark results with DuckDB SQL and with each other."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as plain tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        exact_key,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        str(row),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, ordered=False) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the reference query."""
    actual = df.toArrow()
    expected = run_reference_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [f"{c.name} {c.type}" for c in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(table_to_rows(actual), table_to_rows(expected), ordered)
