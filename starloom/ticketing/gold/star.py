"""End-to-end star schema loads: dimensions first, then the fact table that references them."""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import CREATED_AT, LANDED_AT, LOAD_RUN, INGESTED_AT_SILVER
from starloom.functions.times import timestamp_literal
from starloom.operators.lookup import join_lookup
from starloom.operators.stack import union_with_label
from starloom.operators.upsert import MergeResult
from starloom.operators.watermark import INITIAL_WATERMARK, split_by_time
from starloom.plans.dimension import DimensionSpec, load_dimension
from starloom.plans.fact import Link, with_dimension_attributes
from starloom.plans.lakehouse import Model
from starloom.plans.silver import AS_LANDED, with_ingestion_timestamp
from starloom.sources.scratch import create_scratch_folder, stage
from starloom.ticketing.model import (
    DIM_PASSENGERS,
    DIMENSIONS,
    FACT_BOOKINGS,
    LABEL_COLUMNS,
    DIMENSION_SOURCES,
    SILVER,
    TICKETING,
)
from starloom.ticketing.snapshot import (
    FINAL_RUN_CLOCK,
    DECEMBER,
    MID_YEAR,
    BACKFILL_SINCE,
    RUN_CLOCKS,
    YEAR_END,
    Snapshot,
)

ROUTE_KEYS = ("airline", "origin", "destination")
DIM_ROUTES = DimensionSpec("dim_routes", "flights", ROUTE_KEYS, "dim_route_key")


def gold_star_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the stored star schema and return its facts with dimension labels."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse(*DIMENSIONS, FACT_BOOKINGS)
    lakehouse.load_gold_from(
        {source: snapshot.silver(source) for source in SILVER}, FINAL_RUN_CLOCK
    )
    facts = lakehouse.gold(FACT_BOOKINGS.name).read()
    return with_dimension_attributes(
        facts, lakehouse.dimensions(), FACT_BOOKINGS, LABEL_COLUMNS.values()
    )


def gold_backdated_load_report(
    spark: SparkSession, folder: str, since: datetime = BACKFILL_SINCE
) -> DataFrame:
    """Backfill the entire stored star schema from ``since`` and report load metrics per table.

    ``ignored`` counts the IDs whose stored rows were already up to date.
    """
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse(*DIMENSIONS, FACT_BOOKINGS)
    silver = {source: snapshot.silver(source) for source in SILVER}

    def summarize_load(table: str, result: MergeResult) -> DataFrame:
        merge_counts = [
            F.lit(count).cast("bigint").alias(name)
            for name, count in asdict(result).items()
        ]
        table_df = lakehouse.gold(table).read()
        return table_df.agg(
            *merge_counts,
            F.count("*").alias("stored_rows"),
            F.max(INGESTED_AT_SILVER).alias("watermark"),
        )

    results = lakehouse.load_gold_from(silver, FINAL_RUN_CLOCK, since)
    return union_with_label(
        "table_name",
        {table: summarize_load(table, result) for table, result in results.items()},
    )


def star_with_inferred_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Load bookings and passengers in two runs, inferring members so every booking gets a key.

    A booking that arrives before its passenger references an inferred member, which is updated when
    the passenger's record arrives. ``is_placeholder`` flags the passengers that are still unknown.
    """
    snapshot = Snapshot(spark, folder)
    spec = replace(FACT_BOOKINGS, links=(Link(DIM_PASSENGERS, infer_members=True),))
    lakehouse = snapshot.lakehouse(
        model=Model(dimensions=(DIM_PASSENGERS,), facts=(spec,))
    )
    bookings, passengers = (
        split_by_time(snapshot.silver(source), INGESTED_AT_SILVER, [MID_YEAR])
        for source in ("bookings", "passengers")
    )
    for run, run_time in enumerate((MID_YEAR, YEAR_END)):
        lakehouse.load_gold_from(
            {"bookings": bookings[run], "passengers": passengers[run]}, run_time
        )

    members = lakehouse.gold(DIM_PASSENGERS.name).read()
    members = members.withColumn(
        "is_placeholder",
        F.col(INGESTED_AT_SILVER) == timestamp_literal(INITIAL_WATERMARK),
    )
    facts = lakehouse.gold(spec.name).read()
    facts = facts.select("booking_id", "passenger_id", DIM_PASSENGERS.surrogate_key)
    attributes = ["full_name", "is_placeholder"]
    return with_dimension_attributes(
        facts, {DIM_PASSENGERS.name: members}, spec, attributes
    )


def bronze_to_star_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the year's data from bronze through silver into a new star schema in three runs.

    Each fact records the run that loaded it, with surrogate keys resolved as of that run.
    """
    snapshot = Snapshot(spark, folder)
    spec = replace(FACT_BOOKINGS, columns=(*FACT_BOOKINGS.columns, LOAD_RUN))
    lakehouse = snapshot.lakehouse(model=replace(TICKETING, business=(), facts=(spec,)))
    for run in snapshot.backfill(lakehouse, list(SILVER), [MID_YEAR, DECEMBER]):
        lakehouse.update_silver(AS_LANDED, set_aside=DIMENSION_SOURCES, run=run)
        lakehouse.load_gold(RUN_CLOCKS[run - 1])
    facts = lakehouse.gold(spec.name).read()
    facts = facts.select(*facts.drop(LOAD_RUN).columns, LOAD_RUN)
    return with_dimension_attributes(
        facts, lakehouse.dimensions(), spec, LABEL_COLUMNS.values()
    )


def route_dim_composite_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the route dimension in two runs and look up the route key for each booking's flight."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.lakehouse().gold(DIM_ROUTES.name)
    flight_batches = split_by_time(snapshot.bronze("flights"), LANDED_AT, [MID_YEAR])
    for flights, run_time in zip(flight_batches, (MID_YEAR, YEAR_END)):
        load_dimension(
            with_ingestion_timestamp(flights.select(*ROUTE_KEYS), run_time),
            target,
            DIM_ROUTES,
            run_time,
        )

    route_run = (
        F.when(F.col(CREATED_AT) == timestamp_literal(MID_YEAR), 1)
        .otherwise(2)
        .alias("route_run")
    )
    route = F.struct(DIM_ROUTES.surrogate_key, *ROUTE_KEYS, route_run)
    routes = target.read().withColumn("route", route)
    flights = join_lookup(
        snapshot.current("flights", *ROUTE_KEYS), routes, ROUTE_KEYS, ["route"]
    )
    flights = stage(flights.select("flight_id", "route"), create_scratch_folder(spark))
    bookings = snapshot.current("bookings", "flight_id")
    bronze_bookings = snapshot.bronze("bookings")
    bookings = join_lookup(
        bookings, flights, ["flight_id"], ["route"], origin=bronze_bookings
    )
    return bookings.select("booking_id", "flight_id", "route.*")
