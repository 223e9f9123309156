"""Test helpers for inspecting query plans and metrics, feeding streams and simulating crashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from starloom import AppendTable, StoragePath

# Disable partition coalescing so that even a small table is written as sixteen files.
SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect()``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(df: DataFrame) -> int:
    """Run the query and count the rows read from files. It must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its Spark jobs read from files. For small workloads only."""
    return _sum_stage_metric(spark, action, "inputRecords")


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its Spark jobs write. For small workloads only."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    last_stage_id = max(_get_recent_stage_metrics(spark, metric), default=-1)
    action()
    stage_metrics = _get_recent_stage_metrics(spark, metric)
    assert (
        min(stage_metrics) <= last_stage_id + 1
    ), "the work has more stages than are looked at"
    return sum(
        row_count
        for stage_id, row_count in stage_metrics.items()
        if stage_id > last_stage_id
    )


def _get_recent_stage_metrics(spark: SparkSession, metric: str) -> dict[int, int]:
    """Return the given row count metric for the session's recent stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(120)
    )
    stages = [stages.apply(index) for index in range(stages.size())]
    return {stage.stageId(): getattr(stage, metric)() for stage in stages}


class StreamSource:
    """A streaming source backed by a table that tests append batches to."""

    def __init__(self, path: StoragePath, schema: str) -> None:
        self.table = AppendTable(path)
        self.schema = schema

    def send(self, rows: list[tuple]) -> DataFrame:
        """Append the rows as one batch and return a streaming DataFrame over the table."""
        batch_df = self.table.path.spark.createDataFrame(rows, self.schema)
        self.table.append(batch_df.coalesce(1), self.table.version())
        return self.table.read_stream()


class SimulatedCrash(Exception):
    """Raised to abort a run as if its process had been killed."""


@contextmanager
def stopping_after(owner: object, method: str) -> Iterator[None]:
    """Patch the method to raise ``SimulatedCrash`` after each completed call."""
    original = getattr(owner, method)

    def call_and_crash(*args: object, **kwargs: object) -> None:
        original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(owner, method, call_and_crash):
        yield


@contextmanager
def stopped_after(owner: object, method: str) -> Iterator[None]:
    """Simulate a crash after the method's first completed call and assert that it aborts the block."""
    with stopping_after(owner, method), pytest.raises(SimulatedCrash):
        yield
