"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.definitions import resolve_sql_dependencies
from gridtally.sources.layouts import DELIVERED_LAYOUTS, INBOX


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SELECT against the input tables in `data_dir` and the library's SQL definitions."""
    with duckdb.connect() as connection:
        for layout in (*DELIVERED_LAYOUTS, INBOX):
            path = Path(data_dir, f"{layout.name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(layout.name)
        return connection.sql(resolve_sql_dependencies(sql)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort the rows, using non-float columns as the leading keys."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    is_float = [pa.types.is_floating(t) for t in types]
    sort_keys = sorted(zip(is_float, table.column_names))
    return table.sort_by([(name, "ascending") for _, name in sort_keys])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        _normalize_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- expected --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-6
            )
            matches = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(matches.argmin())
        row_pair = [
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{(~matches).sum()} rows differ in {name}: {row_pair[0]} is not {row_pair[1]}"
