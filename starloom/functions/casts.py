"""Strict casts from strings to numbers and dates.

Spark's built-in casts accept input that is unlikely to be valid source data (``NaN``, ``1.5d``, a
bare year), so the string format is validated as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_NUMERIC_PATTERN = r"[^0-9.eE+ -]"
_DATE_PATTERN = r"\A *+((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]|\z)"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number (``12``, `` -3.50 ``, ``1.2E+02``), or return null if invalid."""
    number = text.try_cast("double")
    is_finite = number - number == 0
    return F.when(is_finite & ~text.rlike(_NON_NUMERIC_PATTERN), number)


def parse_date(text: Column) -> Column:
    """Parse a leading year-month-day date, ignoring any time of day. Return null if invalid."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def safe_cast(text: Column, sql_type: str) -> Column:
    """Cast a string to any Spark SQL type, returning null if it cannot be parsed."""
    if sql_type == "double":
        return parse_number(text)
    if sql_type == "date":
        return parse_date(text)
    return text.try_cast(sql_type)


def is_unparseable(text: Column, sql_type: str) -> Column:
    """Check whether casting would turn a non-null value into null."""
    return text.isNotNull() & safe_cast(text, sql_type).isNull()


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return F.trim(text) == ""
