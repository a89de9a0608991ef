"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stillwell.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows are equal, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(
        expected.cast(schema)
    )
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not len(mismatch_indices), (
            f"{len(mismatch_indices)} rows differ in {name}: "
            f"{actual.take(mismatch_indices[:2]).to_pylist()} instead of {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-8, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
