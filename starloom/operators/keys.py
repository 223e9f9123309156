"""Parallel generation of gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.ranges import repartition_by_key_range, range_offset
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import COMPRESSION, stage

# monotonically_increasing_id stores the row number in its low bits and the partition ID above them.
_ROW_BITS = 33


def with_dense_keys(
    df: DataFrame,
    natural_keys: Sequence[str],
    key_col: str,
    max_key: int,
    scratch: StoragePath,
) -> DataFrame:
    """Assign consecutive surrogate keys from ``max_key + 1``, in ascending natural key order.

    Natural keys must be unique. Rows are range-partitioned and numbered within each partition, then
    offset by the total size of the preceding partitions. One count per partition is collected.
    """
    staged = stage_ranges(repartition_by_key_range(df, natural_keys), scratch)
    sizes = dict(staged.groupBy(range_number()).count().collect())
    return staged.select(
        range_dense_key(sizes, max_key).alias(key_col), *map(named, df.columns)
    )


def stage_ranges(df: DataFrame, scratch: StoragePath) -> DataFrame:
    """Materialize each row with its range partition ID and its position in that partition.

    Range boundaries are sampled, so staging prevents a task retry from reassigning a row.
    """
    return stage(
        df.withColumn("_place", F.monotonically_increasing_id()), scratch, COMPRESSION
    )


def range_number() -> Column:
    """Return the range partition ID of a row staged by ``stage_ranges``."""
    return F.shiftright("_place", _ROW_BITS).cast("int")


def range_dense_key(sizes: Mapping[int, int], max_key: int) -> Column:
    """Return consecutive keys for the first ``sizes`` rows of each range from ``stage_ranges``."""
    return (
        range_offset(range_number(), sizes)
        + F.col("_place") % 2**_ROW_BITS
        + (max_key + 1)
    )
