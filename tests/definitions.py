"""Helpers for running the reference SQL definitions in DuckDB and comparing results against them."""

from __future__ import annotations

from functools import cache

import duckdb
import numpy as np
import pyarrow as pa

from cohortwise.queries.definitions import get_definition_steps
from cohortwise.sources.tables import SCHEMAS, table_path


def input_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory database with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("set timezone = 'UTC'")
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


_shared_database = cache(input_views)


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition and return its result. Steps shared between definitions are computed once."""
    connection = _shared_database(data_dir)
    for step, statement in get_definition_steps(name).items():
        connection.sql(f"create table if not exists {step} as {statement}")
    return connection.table(name).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    sort_cols = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    actual, expected = (
        table.sort_by([(c.name, "ascending") for c in sort_cols])
        for table in (actual, expected)
    )
    for column in actual.schema:
        actual_col = actual[column.name]
        expected_col = expected[column.name].cast(column.type)
        if pa.types.is_floating(column.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                err_msg=column.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), column.name
