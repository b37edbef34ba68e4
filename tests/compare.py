"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmart.sql_text import build_sql


def run_sql(export_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables of an export."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Doubles have a tolerance of 1e-9."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, export_dir: Path | str, query_name: str
) -> None:
    """Assert that a DataFrame has the same schema and rows as the named SQL query in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(export_dir, build_sql(query_name))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"{data_type.value_type}[]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | list)
    ]
    return [
        repr(value) if is_null else str(_normalize_value(value))
        for is_null, value in exact_values
    ], repr(row)


def _normalize_value(value):
    return f"{value.normalize() + 0:f}" if hasattr(value, "normalize") else value


def _close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
