"""Helpers for comparing results against DuckDB and pure Python reference implementations."""

import math
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from racklake.crosscheck import load_duckdb_sql
from racklake.sources.tables import TABLES, table_path


@cache
def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def run_reference_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the library's reference SQL for the named query in DuckDB."""
    return open_duckdb(data_dir).sql(load_duckdb_sql(query_name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan, including operator details."""
    return df.sparkSession.sql("EXPLAIN FORMATTED TABLE {result}", result=df).first()[0]


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the DataFrame and return ``metric`` for each matching operator in the executed plan."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        children = node.children()
        counts = [
            count
            for i in range(children.size())
            for count in collect_metrics(children.apply(i))
        ]
        if node.nodeName().startswith(operator):
            counts.append(node.metrics().apply(metric).value())
        return counts

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def collect_rows(result) -> list[tuple]:
    """Collect a Spark, DuckDB or Arrow result as tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.to_arrow_table()
    if isinstance(result, pa.Table):
        utc_type = pa.timestamp("us", "UTC")
        columns = (
            column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring order, and that column names match if both sides have them."""
    if hasattr(actual, "columns") and hasattr(expected, "columns"):
        assert list(actual.columns) == list(expected.columns)
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(row, expected_row)
        )
        assert (
            rows_match
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
