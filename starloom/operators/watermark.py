"""High watermarks for resuming incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from starloom.columns import INGESTED_AT_SILVER, INGESTED_MICROS
from starloom.functions.times import epoch_micros, timestamp_literal

# Default watermark for a table that is empty or does not exist yet.
INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class ResumePoint:
    """A target table's high watermark, maximum surrogate key and row count."""

    watermark: datetime = INITIAL_WATERMARK
    highest_key: int = 0
    rows: int = 0


def get_resume_point(
    target_df: DataFrame,
    timestamp_column: str = INGESTED_AT_SILVER,
    surrogate_key: str | None = None,
) -> ResumePoint:
    """Compute the target's resume point in a single scan of at most two columns."""
    is_tz_aware = isinstance(target_df.schema[timestamp_column].dataType, TimestampType)
    watermark, highest_key, row_count = target_df.agg(
        (
            F.max(timestamp_column)
            if is_tz_aware
            else F.max(timestamp_column).cast("timestamp_ntz")
        ),
        F.max(surrogate_key or F.lit(0)),
        F.count("*"),
    ).first()
    if is_tz_aware and watermark is not None:
        watermark = watermark.astimezone(timezone.utc)
    return ResumePoint(watermark or INITIAL_WATERMARK, highest_key or 0, row_count)


def with_ingested_micros(df: DataFrame) -> DataFrame:
    """Add the ingestion time in epoch microseconds so ``filter_after_watermark`` can skip files.

    Spark reports a ``timestamp_ntz`` filter as pushed down but does not evaluate it against
    Parquet statistics. Numeric filters do use those statistics.
    """
    return df.withColumn(INGESTED_MICROS, epoch_micros(F.col(INGESTED_AT_SILVER)))


def filter_after_watermark(
    df: DataFrame, watermark: datetime, timestamp_column: str = INGESTED_AT_SILVER
) -> DataFrame:
    """Return rows strictly after the watermark, using a literal to allow predicate pushdown."""
    if timestamp_column == INGESTED_AT_SILVER and INGESTED_MICROS in df.columns:
        return df.where(
            F.col(INGESTED_MICROS) > epoch_micros(timestamp_literal(watermark))
        )
    return df.where(F.col(timestamp_column) > timestamp_literal(watermark))


def split_by_time(
    df: DataFrame, timestamp_column: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into ``[start, end)`` time slices at ascending boundaries, e.g. for a backfill."""
    slices = []
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        slice_df = (
            df
            if start is None
            else df.where(F.col(timestamp_column) >= timestamp_literal(start))
        )
        slices.append(
            slice_df
            if end is None
            else slice_df.where(F.col(timestamp_column) < timestamp_literal(end))
        )
    return slices
