"""Record history rebuilt from bronze, which retains the versions that keyed tables overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import ARRIVAL_ORDER, LANDED_AT
from starloom.operators.history import build_scd2_history, with_member_as_of
from starloom.operators.latest import get_latest_records
from starloom.sources.scratch import create_scratch_folder
from starloom.ticketing.model import ATTRIBUTES
from starloom.ticketing.snapshot import Snapshot


def passenger_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of every passenger, with a validity period for each version."""
    passengers_df = Snapshot(spark, folder).bronze("passengers")
    return build_scd2_history(passengers_df, ["passenger_id"], ATTRIBUTES["passengers"])


def booking_flight_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rescheduling by comparing each booking's point-in-time and current flight versions."""
    snapshot = Snapshot(spark, folder)
    bookings_df = snapshot.current("bookings", "flight_id", LANDED_AT)
    joined_df = with_member_as_of(
        bookings_df,
        snapshot.silver("flights"),
        keys=["flight_id"],
        attributes=["airline", "flight_date"],
        scratch=create_scratch_folder(spark),
        origin=snapshot.bronze("bookings"),
    )
    return joined_df.select(
        "booking_id",
        "flight_id",
        F.col("known.airline").alias("known_airline"),
        F.col("known.flight_date").alias("known_flight_date"),
        F.col("known.landed_at").alias("known_landed_at"),
        F.col("current.flight_date").alias("current_flight_date"),
        F.datediff("current.flight_date", "known.flight_date").alias("days_moved"),
    )


def booking_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the first and latest versions of each booking.

    The status is derived from the current amount: ``active`` (positive), ``cancelled`` (zero),
    ``refunded`` (negative) or ``unpriced`` (null).
    """
    columns = [*ARRIVAL_ORDER, "flight_id", "amount"]
    versions_df = (
        Snapshot(spark, folder).silver("bookings").select("booking_id", *columns)
    )
    amount = F.col("amount")
    status = (
        F.when(amount > 0, "active")
        .when(amount == 0, "cancelled")
        .when(amount < 0, "refunded")
        .otherwise("unpriced")
    )
    return get_latest_records(
        versions_df, ["booking_id"], ARRIVAL_ORDER, sold=F.min(F.struct(*columns))
    ).select(
        "booking_id",
        status.alias("status"),
        F.col("sold")[LANDED_AT].alias("first_landed_at"),
        F.col(LANDED_AT).alias("last_landed_at"),
        F.col("sold.amount").alias("first_amount"),
        amount.alias("current_amount"),
        (~F.col("flight_id").eqNullSafe(F.col("sold.flight_id"))).alias(
            "flight_changed"
        ),
    )
