"""Safely reference columns whose names come from source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, treating dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str, table: str | None = None) -> Column:
    """Reference a column by its literal name, optionally qualified by the alias ``table``."""
    return F.col(quoted(name) if table is None else f"{table}.{quoted(name)}")
