"""The denormalized table of bookings joined to their flight, passenger and airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import ARRIVAL_ORDER, LANDED_AT, LINE_ID
from starloom.functions.times import timestamp_literal
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import join_lookup
from starloom.plans.business import refresh_business_table
from starloom.session import run_concurrently
from starloom.ticketing.model import (
    BUSINESS,
    DIMENSIONS,
    ID_COLUMNS,
    LABEL_COLUMNS,
    DIMENSION_SOURCES,
)
from starloom.ticketing.snapshot import DECEMBER, Snapshot


def silver_business_materialized(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize booking rows joined to their latest flight, passenger and airport records."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    silver_tables = {name: lakehouse.silver(name) for name in BUSINESS.inputs}

    def write_input_table(name: str) -> None:
        if name == BUSINESS.events:
            silver_tables[name].append(snapshot.silver(name), batch=0)
        else:
            silver_tables[name].replace(
                get_latest_records(
                    snapshot.silver(name), [ID_COLUMNS[name]], ARRIVAL_ORDER
                )
            )

    run_concurrently(spark, write_input_table, silver_tables)
    target = lakehouse.silver(BUSINESS.name)
    refresh_business_table(silver_tables, target, BUSINESS)

    business_df = target.read()
    id_columns = [LINE_ID, "airport_id", "passenger_id", "flight_id"]
    return business_df.select(*id_columns, *business_df.drop(*id_columns).columns)


def business_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Total bookings and amounts by dimension match status, to show what the business table drops."""
    snapshot = Snapshot(spark, folder)
    bookings_df = silver_df = snapshot.silver("bookings")
    status_columns = []
    for source in DIMENSION_SOURCES:
        key = ID_COLUMNS[source]
        known_ids_df = snapshot.bronze(source).select(key).distinct()
        bookings_df = join_lookup(
            bookings_df, known_ids_df, [key], {f"known_{key}": key}, origin=silver_df
        )
        status = (
            F.when(F.col(key).isNull(), "null")
            .when(F.col(f"known_{key}").isNull(), "unknown")
            .otherwise("found")
        )
        status_columns.append(status.alias(key.replace("_id", "_status")))
    return bookings_df.groupBy(*status_columns).agg(
        F.count("*").alias("booking_rows"),
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("amount").alias("total_amount"),
    )


def business_table_refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rows to upsert into a business table last refreshed before December.

    A row is ``new``, ``unblocked`` (a missing dimension record arrived) or ``restamped`` (a dimension
    record has a new version). This is derived from each dimension record's first and last landing
    time, so there is no need to read or diff against the old table.
    """
    snapshot = Snapshot(spark, folder)
    last_refresh = timestamp_literal(DECEMBER)
    joined_df = valid_df = snapshot.valid("bookings")
    is_unblocked = is_restamped = F.lit(False)
    for spec in DIMENSIONS:
        label = LABEL_COLUMNS[spec.name]
        first_landed = f"{spec.source}_first"
        last_landed = f"{spec.source}_last"
        versions_df = snapshot.valid(spec.source).select(
            *spec.keys, *ARRIVAL_ORDER, label
        )
        dimension_df = get_latest_records(
            versions_df, spec.keys, ARRIVAL_ORDER, first_landed_at=F.min(LANDED_AT)
        )
        lookup_columns = {
            label: label,
            first_landed: "first_landed_at",
            last_landed: LANDED_AT,
        }
        joined_df = join_lookup(
            joined_df,
            dimension_df,
            spec.keys,
            lookup_columns,
            how="inner",
            origin=valid_df,
        )
        is_unblocked |= F.col(first_landed) >= last_refresh
        is_restamped |= F.col(last_landed) >= last_refresh
    change_type = (
        F.when(F.col(LANDED_AT) >= last_refresh, "new")
        .when(is_unblocked, "unblocked")
        .when(is_restamped, "restamped")
    )
    return (
        joined_df.withColumn("change_type", change_type)
        .dropna(subset=["change_type"])
        .select(
            LINE_ID, "booking_id", "change_type", "airline", "full_name", "airport_name"
        )
        .distinct()
    )
