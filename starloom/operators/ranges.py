"""Key range helpers for range partitioning, row numbering and data skipping."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys`` so that nearby keys are written to the same file."""
    sort_cols = [named(key) for key in keys]
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def range_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the total size of the range partitions that precede ``partition_id``."""
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=0)))
    return F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), partition_id)


def key_bounds(key: str) -> dict[str, Column]:
    """Return the min and max aggregates that compute the bounds for ``within_key_bounds``."""
    return {"least": F.min(named(key)), "greatest": F.max(named(key))}


def within_key_bounds(
    key: str, metrics: Mapping[str, Any], or_null: bool = False
) -> Column:
    """Return a predicate that lets a scan skip files whose keys are outside the observed bounds."""
    bounds = metrics["least"], metrics["greatest"]
    # Values other than integers and ASCII strings might not round-trip exactly through Python.
    if not all(
        isinstance(bound, int | str) and str(bound).isascii() for bound in bounds
    ):
        return F.lit(True)
    return named(key).between(*bounds) | (named(key).isNull() & or_null)
