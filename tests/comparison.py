"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.plans.directory import load_expected_sql
from tillbook.schema import SOURCE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')")
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query against the source tables in DuckDB."""
    return pa.table(connect_duckdb(data_dir).sql(sql))


def build_expected_fact_table(data_dir: str) -> pd.DataFrame:
    """Compute the expected fact table from the order history in DuckDB, independently of Spark."""
    return query(data_dir, load_expected_sql("build_fact_sales")).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and values match, with a float tolerance for summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
