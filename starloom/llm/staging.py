"""Helpers that keep a multi-step job's disk usage close to that of its largest step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.paths import ManagedFolder
from starloom.sources.scratch import create_scratch_folder

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# About 100 MB for records with a few numeric fields each.
MAX_BROADCAST_RECORDS = 1_000_000


def with_join_hint(df: DataFrame, record_count: int) -> DataFrame:
    """Add a broadcast hint, if they fit, to results being joined back to the much larger texts.

    Up to ``MAX_BROADCAST_RECORDS``, broadcasting avoids shuffling the texts. Above that, the join
    shuffles the texts once.
    """
    return F.broadcast(df) if record_count <= MAX_BROADCAST_RECORDS else df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each step's shuffle files as soon as its result is written.

    Otherwise Spark keeps them until the application happens to run garbage collection.
    """
    original_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, original_value)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[ManagedFolder]:
    """Yield a shared scratch folder that is deleted on exit, with shuffle file cleanup enabled."""
    with releasing_shuffles(spark), create_scratch_folder(spark) as folder:
        yield folder
