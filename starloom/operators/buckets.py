"""Bucketed joins of large tables, staged as Parquet files.

Two identically bucketed tables join without a shuffle. Shuffle files are row-oriented and lightly
compressed, while Parquet is columnar, so the buckets use much less disk space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import estimated_bytes
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import COMPRESSION

# Join key types that are compared as stored, without conversion.
BUCKET_TYPES = {"tinyint", "smallint", "int", "bigint", "string", "date"}

# About one to two million rows of Parquet, which a task can sort in memory.
_BUCKET_BYTES = 32 * 2**20
# Each task writes one file per bucket. Above this limit, the files cost more than a shuffle.
_MAX_BUCKETS = 256
# Hash tables cannot spill to disk, so cap the number of build-side rows per task.
_MAX_HASH_JOIN_ROWS = 1_000_000

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SETTING_LOCK = Lock()


def choose_bucket_count(*dfs: DataFrame) -> int | None:
    """Return a bucket count for the join inputs, or None if any is too large or of unknown size."""
    min_buckets = ceil(max(map(estimated_bytes, dfs)) / _BUCKET_BYTES)
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return (
        max(min_buckets, min(parallelism, _MAX_BUCKETS))
        if min_buckets <= _MAX_BUCKETS
        else None
    )


def choose_join_hint(lookup_df: DataFrame, num_buckets: int) -> str:
    """Choose a hash join, which avoids a sort, if the bucketed lookup fits; otherwise sort-merge."""
    within_byte_limit = estimated_bytes(lookup_df) <= num_buckets * _BUCKET_BYTES / 2
    within_row_limit = lookup_df.count() <= num_buckets * _MAX_HASH_JOIN_ROWS
    return "shuffle_hash" if within_byte_limit and within_row_limit else "merge"


def stage_in_buckets(
    df: DataFrame, join_keys: Sequence[str], num_buckets: int, scratch: StoragePath
) -> DataFrame:
    """Stage ``df`` as bucketed Parquet so that a join on exactly ``join_keys`` needs no shuffle.

    Spark only supports bucketing for catalog tables, so one is registered temporarily and dropped
    once it has been loaded as a DataFrame.
    """
    spark = df.sparkSession
    table = f"starloom_buckets_{uuid4().hex}"
    # Catalogs reject some column names that are valid in a DataFrame.
    safe_names = {name.lower(): f"c{index}" for index, name in enumerate(df.columns)}
    writer = df.toDF(*safe_names.values()).write.options(compression=COMPRESSION)
    writer = writer.bucketBy(
        num_buckets, [safe_names[name.lower()] for name in join_keys]
    )
    try:
        with _override_split_size(spark):
            writer.saveAsTable(
                table, format="parquet", path=str((scratch / table).absolute())
            )
        return spark.table(table).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def _override_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so tasks can sort rows by bucket without spilling."""
    with _SPLIT_SETTING_LOCK:
        original_value = spark.conf.get(_SPLIT_SETTING)
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        spark.conf.set(_SPLIT_SETTING, min(split_bytes, _BUCKET_BYTES))
        try:
            yield
        finally:
            spark.conf.set(_SPLIT_SETTING, original_value)
