"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starloom.sources.paths import StoragePath
from starloom.sources.tables import AppendTable, MergeTable

# PySpark initializes foreachBatch on first use, and that initialization is not thread-safe.
_FIRST_USE = Lock()


class ProgressLost(Exception):
    """A table's checkpoint is missing or differs from the one it was written with."""


def run_available_now_into(
    stream: DataFrame,
    table: AppendTable | MergeTable,
    apply_batch: Callable[[DataFrame, int], object],
) -> None:
    """Validate the table's checkpoint, then call ``run_available_now`` with it.

    Batch IDs restart at 0 with every new checkpoint, so new batches could be mistaken for committed
    ones. The table therefore stores the streaming query ID, and a mismatch raises ``ProgressLost``
    before anything is written.
    """
    metadata_file = table.checkpoint / "metadata"
    owner_file = table.path / "_stream.json"
    has_progress = metadata_file.exists() and bool(
        (table.checkpoint / "offsets").names()
    )
    if owner_file.exists():
        checkpoint_lost = (
            not has_progress
            or metadata_file.read_json()["id"] != owner_file.read_json()["id"]
        )
    else:
        checkpoint_lost = (
            not has_progress and isinstance(table, AppendTable) and table.version() > 0
        )
    if checkpoint_lost:
        raise ProgressLost(
            f"{table.checkpoint} does not hold the progress of the table at {table.path};"
            " restore it, or rebuild the table with a full refresh"
        )

    def record_owner_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        if not owner_file.exists():
            owner_file.create_json(metadata_file.read_json())
        apply_batch(batch_df, batch_id)

    run_available_now(stream, table.checkpoint, record_owner_and_apply)


def run_available_now(
    stream: DataFrame,
    checkpoint: StoragePath,
    apply_batch: Callable[[DataFrame, int], object],
) -> None:
    """Apply every micro-batch not yet committed to the checkpoint, then stop.

    An interrupted batch is replayed with the same ID and rows. Exceptions from ``apply_batch``
    are re-raised unwrapped, so callers can catch them by type.
    """
    errors: list[Exception] = []

    def apply_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            apply_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    with _FIRST_USE:
        writer = stream.writeStream.outputMode("append").foreachBatch(
            apply_and_capture_error
        )
    query = (
        writer.option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
