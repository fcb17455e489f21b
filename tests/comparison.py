"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.sources.lake import TABLES, Lake


def connect_duckdb(data_dir: str, **results: DataFrame):
    """Return a DuckDB connection with views for the snapshot's tables and any Spark results."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Lake(data_dir).snapshot_path(name)}'"
        )
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Floating-point sums depend on summation order, so sort by those columns last.
    floats_last = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_columns = [
        column for column in floats_last if not pa.types.is_nested(column.type)
    ]
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
