"""Fact loads, run on copies of a snapshot's stored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.watermark import filter_after_watermark, get_resume_point
from starloom.plans.fact import fact_rows, load_fact
from starloom.plans.lakehouse import Lakehouse
from starloom.ticketing.model import FACT_BOOKINGS
from starloom.ticketing.snapshot import BACKFILL_SINCE, Snapshot

# One row per booking and itinerary, so that a rebooking adds a row instead of replacing one.
FACT_ITINERARIES = replace(
    FACT_BOOKINGS,
    name="fact_itineraries",
    keys=("booking_id", "passenger_id", "airport_id", "flight_id"),
    links=(),
)


def fact_star_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the three surrogate keys for each booking row after the fact table's watermark."""
    snapshot = Snapshot(spark, folder)
    watermark = get_resume_point(snapshot.stored(FACT_BOOKINGS)).watermark
    incremental_df = filter_after_watermark(snapshot.silver("bookings"), watermark)
    return fact_rows(incremental_df, snapshot.dimensions(), FACT_BOOKINGS)


def gold_fact_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the fact table from all bookings, with surrogate keys from the stored dimensions."""
    snapshot = Snapshot(spark, folder)
    return _load_bookings(snapshot, snapshot.lakehouse())


def gold_fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge bookings newer than the watermark into the stored fact table."""
    snapshot = Snapshot(spark, folder)
    return _load_bookings(snapshot, snapshot.lakehouse(FACT_BOOKINGS))


def gold_fact_backdated_refresh(
    spark: SparkSession, folder: str, since: datetime = BACKFILL_SINCE
) -> DataFrame:
    """Backfill the fact table from ``since``, leaving up-to-date rows unchanged."""
    snapshot = Snapshot(spark, folder)
    return _load_bookings(snapshot, snapshot.lakehouse(FACT_BOOKINGS), since)


def fact_composite_key_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new bookings on the composite key of booking, passenger, airport and flight."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.lakehouse().gold(FACT_ITINERARIES.name)
    target.replace(snapshot.stored(FACT_BOOKINGS).select(*FACT_ITINERARIES.columns))
    load_fact(snapshot.silver("bookings"), {}, target, FACT_ITINERARIES)
    return target.read()


def _load_bookings(
    snapshot: Snapshot, lakehouse: Lakehouse, since: datetime | None = None
) -> DataFrame:
    target = lakehouse.gold(FACT_BOOKINGS.name)
    load_fact(
        snapshot.silver("bookings"), snapshot.dimensions(), target, FACT_BOOKINGS, since
    )
    return target.read()
