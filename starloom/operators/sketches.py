"""Profile large tables in a single scan, shuffling bounded-size sketches instead of raw values.

Sketches are merged in two stages so that no single task receives one from every input partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starloom.functions.casts import is_blank
from starloom.functions.names import named

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_GROUPS = 512


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def merged_distinct_estimate(sketch_col: str) -> Column:
    """Aggregate a column of sketches into an estimate of their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and approximate distinct counts and max length per string column."""
    partial_aggs = [F.count("*").alias("rows")]
    profiles = []
    for index, name in enumerate(columns):
        partial_aggs += [
            F.count_if(named(name).isNull()).alias(f"nulls_{index}"),
            F.count_if(is_blank(named(name))).alias(f"blanks_{index}"),
            F.max(F.length(named(name))).alias(f"length_{index}"),
            distinct_sketch(named(name)).alias(f"sketch_{index}"),
        ]
        profile = F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum("rows")).alias("total_rows"),
            F.zeroifnull(F.sum(f"nulls_{index}")).alias("null_rows"),
            F.zeroifnull(F.sum(f"blanks_{index}")).alias("blank_rows"),
            F.max(f"length_{index}").alias("max_length"),
            merged_distinct_estimate(f"sketch_{index}").alias("approx_distinct"),
        )
        profiles.append(profile)
    merged = (
        _group_for_partial_merge(df)
        .agg(*partial_aggs)
        .agg(F.array(*profiles).alias("profiles"))
    )
    return merged.select(F.inline("profiles"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with estimated counts.

    Estimates never undercount, and overcount by less than a fifth of that share. No frequent value
    is missed, but one just below the threshold may be reported. Nulls are excluded.
    """
    max_items_tracked = math.ceil(20 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})")
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k = F.expr(f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / min_share)})")
    unpivoted = df.unpivot([], list(columns), "key_column", "key_value")
    return (
        _group_for_partial_merge(unpivoted, "key_column")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("key_column")
        .agg(top_k.alias("values"), F.sum("rows").alias("total_rows"))
        .select(
            "key_column",
            F.inline("values").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(F.col("key_value").isNotNull())
        .where(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    return df.withColumn("_merge_group", merge_group).groupBy(*keys, "_merge_group")
