"""Timestamp helpers that do not depend on the session or system time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used as the default run timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive value, or a ``timestamp`` from an aware one.

    ``lit`` would interpret a naive value in the system time zone and shift it.
    """
    return F.lit(value.isoformat()).cast(
        "timestamp_ltz" if value.tzinfo else "timestamp_ntz"
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch, with no time zone adjustment."""
    seconds = (timestamp.cast("timestamp_ntz") - timestamp_literal(_EPOCH)).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600
