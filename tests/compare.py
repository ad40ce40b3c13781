"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from tests.archives import SCHEMAS
from tickmood.functions.times import utc


def _arrow_to_records(table) -> list[dict]:
    return [
        {k: utc(v) if isinstance(v, datetime) else v for k, v in row.items()}
        for row in table.to_pylist()
    ]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect ``df`` as dicts with UTC timestamps, preserving row order."""
    return _arrow_to_records(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(archive_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against an archive's tables and return the rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{archive_dir}/{table}.parquet").create_view(table)
        return _arrow_to_records(connection.sql(sql).to_arrow_table())


def _order(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
