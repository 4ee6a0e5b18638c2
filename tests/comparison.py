"""Helpers to compare Spark and DuckDB results, ignoring row order, and to inspect query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.sources.tables import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    if actual.equals(expected):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_type = pa.timestamp("us", "UTC")
    types = {
        f.name: timestamp_type if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
