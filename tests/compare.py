"""Helpers for comparing a job's output with the result of its reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starloom.ticketing.expected import expected_sql

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls last."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_matches_statement(
    spark: SparkSession, job: Callable, folder: str | Path
) -> None:
    assert_matches_sql(job(spark, str(folder)), expected_sql(job), folder)


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = in_order(expected.fetchall())
    actual_rows = collect_sorted_rows(result_df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
    return (2, 0) if value is None else (0, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
