"""Helpers for comparing Spark results with a reference SQL query or expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    *("shop_customers", "shop_products", "shop_orders", "shop_order_items"),
    *("order_feed", "item_feed", "customer_feed"),
    *("delivery_files", "delivery_lines", "check_rules"),
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(files).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a small tolerance for doubles."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} is not {_columns(expected)}"
    assert_rows(actual, collect_rows(expected))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-13, abs_tol=1e-13)
    return one == other


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]
