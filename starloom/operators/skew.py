"""Utilities for handling data skew.

Hot keys detected by sampling are salted. Any skew the sample misses is left to adaptive query
execution (AQE), using a join condition that allows it to split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.sketches import find_frequent_values

HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.01
_NUM_SALTS = 1024
_COPIES_PER_CHUNK = 10_000


def skew_join_condition(
    left_keys: Sequence[Column], right_keys: Sequence[Column], nulls_match: bool = False
) -> Column:
    """Build an equi-join condition that allows AQE to split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and no later step relies on that partitioning. This does not hold next to an aggregation on
    the join key, which is the common case here. Joining on a hash of the keys gives the join its
    own partitioning and lets it sort or probe on a single number, which is nearly twice as fast
    as on strings. The keys are then compared exactly, inside a ``coalesce`` that prevents Spark
    from also sorting by them.
    """
    condition = F.xxhash64(*left_keys) == F.xxhash64(*right_keys)
    for left_key, right_key in zip(left_keys, right_keys, strict=True):
        if nulls_match:
            condition &= F.coalesce(
                left_key == right_key, left_key.isNull() & right_key.isNull()
            )
        else:
            condition &= (
                F.coalesce(left_key == right_key, F.lit(False)) & right_key.isNotNull()
            )
    return condition


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def find_hot_keys(rows: DataFrame) -> dict[str, list]:
    """Return each column's values that reach ``HOT_KEY_THRESHOLD`` in a sample (up to ~100)."""
    hot_keys = {name: [] for name in rows.columns}
    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0)
    for row in find_frequent_values(
        sample_df, rows.columns, HOT_KEY_THRESHOLD
    ).collect():
        hot_keys[row.key_column].append(row.key_value)
    return hot_keys


def add_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Add ``_salt``: a value that is stable across task retries for hot keys, and 0 otherwise."""
    salt = F.when(is_hot, F.spark_partition_id() % _NUM_SALTS).otherwise(0)
    return rows.withColumn("_salt", salt)


def explode_salts(lookup_df: DataFrame, is_hot: Column) -> DataFrame:
    """Add ``_salt``, replicating hot-key rows for every value that ``add_salt`` can assign."""
    max_salt = F.when(is_hot, _NUM_SALTS - 1).otherwise(0)
    return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def replicate_rows(rows: DataFrame, num_copies: Column, most: int) -> DataFrame:
    """Repeat each row ``num_copies`` times. ``most`` must be an upper bound on ``num_copies``.

    Rows with very large copy counts are first split into chunks and distributed across tasks.
    """
    df = rows.withColumn("_times", num_copies.cast("bigint")).where("_times > 0")
    if most > _COPIES_PER_CHUNK:
        chunks = F.explode(F.sequence("_times", F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        df = df.withColumn("_times", chunks)
        df = df.repartition(num_partitions, *map(named, df.columns))
    if most > 1:
        copy_indices = F.sequence(F.lit(1), F.least("_times", F.lit(_COPIES_PER_CHUNK)))
        df = df.withColumn("_times", F.explode(copy_indices))
    return df.drop("_times")
