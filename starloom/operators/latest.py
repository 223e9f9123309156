"""Deduplication to one row per key.

Rows are selected by aggregating a struct of the whole row rather than with a window. Partial
aggregation means that even a heavily skewed key shuffles only one row per task.
Select the columns you need beforehand: Spark cannot prune columns inside the aggregated struct.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls lowest.

    The remaining columns break ties, so the result does not depend on partitioning or retries.
    ``extra_aggs`` are additional aggregates computed over all rows of each key.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max, extra_aggs)


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.min, {})


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    deduplicated = df.groupBy(*map(named, keys)).agg(
        agg_func(F.struct(*map(named, sort_cols))).alias("_row"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )
    columns = [
        named(name) if name in keys else named(name, "_row") for name in df.columns
    ]
    return deduplicated.select(*columns, *extra_aggs)
