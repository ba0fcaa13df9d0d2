"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    unexpected, missing = Counter(actual), Counter(expected)
    unexpected, missing = unexpected - missing, missing - unexpected

    def non_float_key(row: tuple) -> str:
        return str([hash(value) for value in row if not isinstance(value, float)])

    approx_missing = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(missing.elements(), key=non_float_key)
    ]
    rows_match = sorted(unexpected.elements(), key=non_float_key) == approx_missing
    assert rows_match, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}\n"
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows
