"""Stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.sources.paths import ManagedFolder, StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet compression codec. Spark's default, Snappy, compresses IDs and keys much less effectively.
COMPRESSION = "zstd"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch directory in the shared checkpoint location, deleted on application exit."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    scratch = ManagedFolder(StoragePath(spark, base_dir), "starloom")
    scratch.remove_when_application_ends()
    return scratch


def stage(
    rows: DataFrame, scratch: StoragePath, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to Parquet, giving later steps stable rows and size statistics."""
    staging_dir = scratch / uuid4().hex
    rows.write.parquet(str(staging_dir), compression=compression)
    return staging_dir.spark.read.schema(rows.schema).parquet(staging_dir.pattern)


def stage_with_metrics(
    rows: DataFrame, scratch: StoragePath, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with ``stage`` and collect aggregate metrics during the write."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return stage(rows.observe(observation, *aggregates), scratch), observation.get
