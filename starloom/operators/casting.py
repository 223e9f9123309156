"""Type casting for the string columns of bronze tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.columns import LANDED_AT
from starloom.functions.casts import is_unparseable, safe_cast
from starloom.functions.names import named


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to SQL types. Unparseable values become null, or raise if ``strict``."""

    def cast_column(name: str, sql_type: str) -> Column:
        text = named(name)
        if not strict:
            return safe_cast(text, sql_type)
        error = F.raise_error(
            F.concat(F.lit(f"{name} is no readable {sql_type}: "), text)
        )
        return F.when(is_unparseable(text, sql_type), error).otherwise(
            safe_cast(text, sql_type)
        )

    return df.withColumns(
        {name: cast_column(name, sql_type) for name, sql_type in types.items()}
    )


def find_unparseable_values(bronze: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return each raw value that fails to cast, with its count and first and last landing times."""
    failures = [
        F.when(is_unparseable(named(name), sql_type), named(name)).alias(name)
        for name, sql_type in types.items()
    ]
    return (
        bronze.select(LANDED_AT, *failures)
        .unpivot(LANDED_AT, None, "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("failed_rows"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
    )
