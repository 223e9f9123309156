"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORIGINAL_ROW_COLUMN = "given"


def nest_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the ``given`` struct and add ``working_columns`` alongside it."""
    columns = [column.alias(name) for name, column in working_columns.items()]
    return rows.select(F.struct("*").alias(_ORIGINAL_ROW_COLUMN), *columns)


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the original columns and add ``result_columns``, replacing any of the same name."""
    columns = [
        result_columns.pop(name.lower(), F.col(_ORIGINAL_ROW_COLUMN)[name]).alias(name)
        for name in rows.schema[_ORIGINAL_ROW_COLUMN].dataType.names
    ]
    return rows.select(
        *columns, *[column.alias(name) for name, column in result_columns.items()]
    )
