"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from billweave.schemas import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df, query: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        if got != wanted:
            assert all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{format_type(data_type.value_type)}>"
        return (
            "timestamp"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, rounding doubles in the sort key to tolerate floating-point summation error."""

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [value for value in row if not isinstance(value, float)]
        rounded_doubles = [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]
        return repr(exact_values), repr(rounded_doubles) + repr(
            [value is None for value in row]
        )

    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
