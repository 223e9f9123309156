"""Streaming jobs for bookings, backfilled from a snapshot.

The year's data arrives in three batches. Each job stops after a batch and resumes from its
checkpoint.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.columns import ARRIVAL_ORDER, LANDED_AT, LINE_ID
from starloom.operators.quality import filter_valid_rows
from starloom.plans.fact import stream_into_fact
from starloom.plans.lakehouse import Lakehouse
from starloom.plans.silver import AS_LANDED, silver_rows
from starloom.streaming.dedup import RECORD_HASH, append_deduplicated
from starloom.streaming.totals import TotalsSpec, maintain_totals
from starloom.streaming.waiting import (
    DEADLINE,
    WaitSpec,
    expire_waiting,
    wait_for_members,
)
from starloom.ticketing.model import COLUMNS, FACT_BOOKINGS, SILVER
from starloom.ticketing.snapshot import DECEMBER, MID_YEAR, Snapshot

BATCH_CUTOFFS = (MID_YEAR, DECEMBER)

# line_id breaks ties between rows from the same delivery that arrive in different batches.
STREAMED_FACTS = replace(FACT_BOOKINGS, columns=(*FACT_BOOKINGS.columns, LINE_ID))

DAILY_REVENUE = TotalsSpec(
    keys=("booking_id",),
    sequence=ARRIVAL_ORDER,
    groups=("airport_id", "booking_date"),
    amount="amount",
    count_as="bookings",
    sum_as="revenue",
)

WAIT_FOR_PASSENGER = WaitSpec(
    LINE_ID, "passenger_id", LANDED_AT, patience=timedelta(days=7)
)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed bookings into a fact table with surrogate keys from existing dimensions."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    target = lakehouse.gold(STREAMED_FACTS.name)
    for _ in snapshot.backfill(lakehouse, ["bookings"], BATCH_CUTOFFS):
        stream_into_fact(
            _stream_typed_bookings(lakehouse),
            snapshot.dimensions(),
            target,
            STREAMED_FACTS,
        )
    facts_df = target.read()
    return facts_df.select(*facts_df.drop(LINE_ID).columns, LINE_ID)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain revenue per airport and booking date, adjusting totals when a booking is amended."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    current_table = lakehouse.silver("current_bookings")
    totals_table = lakehouse.gold("daily_revenue")
    for _ in snapshot.backfill(lakehouse, ["bookings"], BATCH_CUTOFFS):
        maintain_totals(
            _stream_typed_bookings(lakehouse),
            current_table,
            totals_table,
            DAILY_REVENUE,
        )
    return totals_table.read().select(*DAILY_REVENUE.columns)


def stream_booking_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the bookings stream into a table, dropping resent or reloaded records."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    target = lakehouse.silver("distinct_bookings")
    for _ in snapshot.backfill(lakehouse, ["bookings"], BATCH_CUTOFFS):
        append_deduplicated(
            _stream_valid_bookings(lakehouse).select(*COLUMNS["bookings"]), target
        )
    return target.read().drop(RECORD_HASH)


def stream_booking_passenger_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer booking lines up to seven days for late-arriving passengers; return each outcome."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    arrivals_table = lakehouse.silver("passenger_arrivals")
    outcomes_table = lakehouse.silver("held_bookings")
    for _ in snapshot.backfill(lakehouse, ["bookings", "passengers"], BATCH_CUTOFFS):
        bookings_df = _stream_valid_bookings(lakehouse).select(
            LINE_ID, "booking_id", "passenger_id", LANDED_AT
        )
        passengers_df = lakehouse.bronze("passengers").read_stream()
        wait_for_members(
            bookings_df,
            passengers_df,
            arrivals_table,
            outcomes_table,
            WAIT_FOR_PASSENGER,
        )
    expire_waiting(outcomes_table, WAIT_FOR_PASSENGER)
    return outcomes_table.read().drop(LANDED_AT, DEADLINE)


def _stream_valid_bookings(lakehouse: Lakehouse) -> DataFrame:
    return filter_valid_rows(
        lakehouse.bronze("bookings").read_stream(), SILVER["bookings"].rules
    )


def _stream_typed_bookings(lakehouse: Lakehouse) -> DataFrame:
    return silver_rows(
        lakehouse.bronze("bookings").read_stream(), SILVER["bookings"], AS_LANDED
    )
