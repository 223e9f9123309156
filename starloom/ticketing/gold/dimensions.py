"""Dimension loads, run on copies of a snapshot's stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import CREATED_AT, LANDED_AT, INGESTED_AT_SILVER, UPDATED_AT
from starloom.operators.keys import with_dense_keys
from starloom.operators.lookup import LookupSpec, join_lookup, join_lookups
from starloom.operators.stack import union_with_label
from starloom.operators.watermark import get_resume_point, split_by_time
from starloom.plans.dimension import (
    DimensionSpec,
    add_inferred_members,
    load_dimension,
    preview_changes,
    widen_dimension,
)
from starloom.plans.silver import AS_LANDED, silver_rows
from starloom.sources.scratch import create_scratch_folder, stage
from starloom.ticketing.model import (
    ATTRIBUTES,
    DIM_AIRPORTS,
    DIM_FLIGHTS,
    DIM_PASSENGERS,
    DIMENSIONS,
    LABEL_COLUMNS,
    DIMENSION_SOURCES,
    SILVER,
)
from starloom.ticketing.snapshot import (
    FINAL_RUN_CLOCK,
    DECEMBER,
    BACKFILL_SINCE,
    YEAR_END,
    Snapshot,
)


def gold_dims_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the three dimensions and return each member's keys and label."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    silver = {source: snapshot.silver(source) for source in DIMENSION_SOURCES}
    lakehouse.load_gold_from(silver, FINAL_RUN_CLOCK)

    def read_members(spec: DimensionSpec) -> DataFrame:
        dim_df = lakehouse.gold(spec.name).read()
        return dim_df.select(
            F.col(spec.keys[0]).alias("natural_id"),
            F.col(spec.surrogate_key).alias("surrogate_key"),
            F.col(LABEL_COLUMNS[spec.name]).alias("label"),
            INGESTED_AT_SILVER,
            CREATED_AT,
            UPDATED_AT,
        )

    return union_with_label(
        "dimension", {spec.source: read_members(spec) for spec in DIMENSIONS}
    )


def gold_dim_flights_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the flights that changed since the last load into the stored dimension."""
    return _load_stored_dimension(Snapshot(spark, folder), DIM_FLIGHTS)


def gold_dim_passengers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the passengers who changed since the last load into the stored dimension."""
    return _load_stored_dimension(Snapshot(spark, folder), DIM_PASSENGERS)


def gold_dim_airports_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the airports that changed since the last load into the stored dimension."""
    return _load_stored_dimension(Snapshot(spark, folder), DIM_AIRPORTS)


def gold_dim_backdated_refresh(
    spark: SparkSession, folder: str, since: datetime = BACKFILL_SINCE
) -> DataFrame:
    """Backfill the passenger dimension from ``since`` to pick up rows that earlier loads missed."""
    return _load_stored_dimension(Snapshot(spark, folder), DIM_PASSENGERS, since)


def gold_dim_column_backfill(
    spark: SparkSession, folder: str, promoted: Sequence[str] = ("loyalty_tier",)
) -> DataFrame:
    """Load passengers in two runs, promoting rescued fields to columns in the second.

    Existing members are backfilled with the new values and keep their keys and timestamps.
    """
    snapshot = Snapshot(spark, folder)
    target = snapshot.lakehouse(DIM_PASSENGERS).gold(DIM_PASSENGERS.name)
    before_december, _ = split_by_time(
        snapshot.silver("passengers"), INGESTED_AT_SILVER, [DECEMBER]
    )
    load_dimension(before_december, target, DIM_PASSENGERS, DECEMBER)

    evolved_spec = replace(
        SILVER["passengers"], recovered={name: name for name in promoted}
    )
    passengers = silver_rows(snapshot.bronze("passengers"), evolved_spec, AS_LANDED)
    widen_dimension(passengers, target, DIM_PASSENGERS, YEAR_END)
    load_dimension(passengers, target, DIM_PASSENGERS, YEAR_END)
    return target.read()


def dim_change_split(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the passengers in the next load as new, changed or resent without changes."""
    snapshot = Snapshot(spark, folder)
    source_df = snapshot.silver("passengers")
    dim_df = snapshot.stored(DIM_PASSENGERS)
    return preview_changes(source_df, dim_df, DIM_PASSENGERS, ATTRIBUTES["passengers"])


def dense_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keep existing surrogate keys and assign consecutive ones to new passengers in ID order."""
    snapshot = Snapshot(spark, folder)
    natural_keys = list(DIM_PASSENGERS.keys)
    surrogate_key = DIM_PASSENGERS.surrogate_key
    dim_df = snapshot.stored(DIM_PASSENGERS)
    source_ids = snapshot.valid("passengers").select(*natural_keys)
    members = source_ids.unionByName(
        dim_df.select(*natural_keys, surrogate_key), allowMissingColumns=True
    )
    new_ids = (
        members.groupBy(*natural_keys)
        .agg(F.max(surrogate_key).alias(surrogate_key))
        .where(F.isnull(surrogate_key))
        .drop(surrogate_key)
    )

    max_key = get_resume_point(dim_df, surrogate_key=surrogate_key).highest_key
    new_keys = with_dense_keys(
        new_ids, natural_keys, surrogate_key, max_key, create_scratch_folder(spark)
    )
    existing_keys = dim_df.select(
        *natural_keys, surrogate_key, F.lit(False).alias("is_new")
    )
    return existing_keys.unionByName(new_keys.withColumn("is_new", F.lit(True)))


def dim_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Add inferred members for passengers with bookings but no record, and count their bookings."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.lakehouse(DIM_PASSENGERS).gold(DIM_PASSENGERS.name)
    known_ids = snapshot.bronze("passengers").select("passenger_id").distinct()
    bookings = snapshot.valid("bookings")
    lookup_columns = {"on_record": "passenger_id"}
    missing_passengers = (
        join_lookup(
            bookings, known_ids, ["passenger_id"], lookup_columns, origin=bookings
        )
        .where(F.isnull("on_record"))
        .groupBy("passenger_id")
        .agg(
            F.count_distinct("booking_id").alias("waiting_bookings"),
            F.min(LANDED_AT).alias("first_seen_at"),
        )
    )
    missing_passengers = stage(missing_passengers, create_scratch_folder(spark))
    inferred_members = add_inferred_members(
        missing_passengers, target, DIM_PASSENGERS, FINAL_RUN_CLOCK
    )
    return inferred_members.drop(*ATTRIBUTES["passengers"]).join(
        missing_passengers, "passenger_id"
    )


def flight_airport_role_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each flight to the role-playing airport dimension as origin and as destination."""
    snapshot = Snapshot(spark, folder)

    def build_airport_lookup(role: str) -> LookupSpec:
        lookup_columns = {
            f"{role}_airport_key": DIM_AIRPORTS.surrogate_key,
            f"{role}_country": "country",
        }
        return LookupSpec(
            snapshot.stored(DIM_AIRPORTS), {role: "airport_id"}, lookup_columns
        )

    roles = ("origin", "destination")
    bronze_flights = snapshot.bronze("flights")
    flights = join_lookups(
        snapshot.current("flights", *roles),
        map(build_airport_lookup, roles),
        bronze_flights,
    )
    return flights.select(
        "flight_id",
        "origin",
        "destination",
        "origin_airport_key",
        "destination_airport_key",
        "origin_country",
        "destination_country",
        (F.col("origin_country") != F.col("destination_country")).alias(
            "is_international"
        ),
    )


def _load_stored_dimension(
    snapshot: Snapshot, spec: DimensionSpec, since: datetime | None = None
) -> DataFrame:
    target = snapshot.lakehouse(spec).gold(spec.name)
    load_dimension(snapshot.silver(spec.source), target, spec, FINAL_RUN_CLOCK, since)
    return target.read()
