"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order. Floats are compared with a relative tolerance."""
    types = dict(zip(actual.column_names, actual.schema.types))
    assert types == dict(zip(expected.column_names, expected.schema.types))
    assert actual.num_rows == expected.num_rows
    float_cols = [name for name, dtype in types.items() if pa.types.is_floating(dtype)]
    sort_keys = [(name, "ascending") for name in types if name not in float_cols]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        approx_values = {
            name: pytest.approx(expected_row[name], rel=1e-11)
            for name in float_cols
            if expected_row[name]
        }
        assert (
            actual_row == expected_row | approx_values
        ), f"{actual_row} != {expected_row}"
