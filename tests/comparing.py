"""Helpers for comparing Spark results against each query's reference SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattyard.plans.definitions import get_sql_definition

TABLES = (
    "broker_messages",
    "telemetry_history",
    "slot_readings",
    "trace_requests",
    "rack_layout",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(query: Callable, data_dir: str) -> pa.Table:
    """Run the query's SQL definition against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.sql(get_sql_definition(query)).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Return the rows sorted by their non-float columns, so that rounding error cannot affect the order."""
    schema = pa.schema(
        [(field.name, _normalize_type(field.type)) for field in table.schema]
    )
    sort_columns = sorted(
        field.name for field in schema if not pa.types.is_floating(field.type)
    )
    return sorted(
        table.cast(schema).to_pylist(),
        key=lambda row: repr([row[name] for name in sort_columns]),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    types = [
        {field.name: _normalize_type(field.type) for field in table.schema}
        for table in (actual, expected)
    ]
    assert types[0] == types[1], f"columns {types[0]} are not {types[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(got, wanted) {mismatches} in row {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
