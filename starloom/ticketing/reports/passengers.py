"""Passenger lifetime value, cohort retention and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.graph import connected_components
from starloom.operators.lookup import join_lookup
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder, stage
from starloom.ticketing.snapshot import Snapshot

# An email or phone shared by more accounts than this is treated as a placeholder and not matched.
PLACEHOLDER_ACCOUNTS = 20


def passenger_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every passenger's current bookings, spending and most booked airline.

    Bookings are pre-aggregated by passenger and airline to reduce skew from the shared guest account.
    """
    snapshot = Snapshot(spark, folder)
    bookings_df = snapshot.current(
        "bookings", "passenger_id", "flight_id", "amount", "booking_date"
    )
    airline_stats_df = (
        snapshot.with_flight(bookings_df, "airline")
        .groupBy("passenger_id", "airline")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("amount").alias("amount"),
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
        )
    )
    airline_sort_key = F.when(
        F.isnotnull("airline"), F.struct(-F.col("bookings"), "airline")
    )
    passenger_stats_df = airline_stats_df.groupBy("passenger_id").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("amount").alias("total_amount"),
        F.min("first_date").alias("first_booking_date"),
        F.max("last_date").alias("last_booking_date"),
        F.min(airline_sort_key)["airline"].alias("top_airline"),
    )
    passengers_df = snapshot.current("passengers", "nationality")
    return passengers_df.join(passenger_stats_df, "passenger_id", "left").fillna(
        {"bookings": 0}
    )


def passenger_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for passenger cohorts defined by first booking month."""
    bookings_df = Snapshot(spark, folder).current(
        "bookings", "passenger_id", "booking_date"
    )
    # Both windows have one row per month in each partition, regardless of booking volume.
    activity_df = bookings_df.select(
        "passenger_id", F.trunc("booking_date", "month").alias("month")
    )
    month_offset = F.months_between("month", "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        activity_df.dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("passenger_id"))
        )
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(F.count("*").alias("active_passengers"))
        .withColumn("cohort_size", F.first("active_passengers").over(cohort_window))
        .withColumn("retention", F.col("active_passengers") / F.col("cohort_size"))
    )


def passenger_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or phone numbers.

    The cluster id is its minimum passenger id. Historical account versions are also matched.
    """
    accounts_df = Snapshot(spark, folder).valid("passengers")
    scratch = create_scratch_folder(spark)
    components_df = connected_components(
        _build_identity_edges(accounts_df, scratch), scratch
    )
    sizes_df = components_df.groupBy("least").agg((F.count("*") + 1).alias("size"))
    members_df = join_lookup(
        components_df, sizes_df, ["least"], ["size"], origin=components_df
    )
    members_df = members_df.unionByName(sizes_df.withColumn("node", F.col("least")))
    all_nodes_df = accounts_df.select(F.col("passenger_id").alias("node")).distinct()
    return all_nodes_df.join(members_df, "node", "left").select(
        F.col("node").alias("passenger_id"),
        F.coalesce("least", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _build_identity_edges(accounts_df: DataFrame, scratch: StoragePath) -> DataFrame:
    """Link accounts sharing an email or phone to their minimum id, avoiding all-pairs edges."""
    normalised_df = accounts_df.select(
        "passenger_id",
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase).alias("email"),
        F.regexp_replace("phone", "[^0-9]+", "").alias("phone"),
    )
    contact_keys = ["kind", "value"]
    contacts_df = normalised_df.unpivot("passenger_id", None, *contact_keys).where(
        F.col("value") != ""
    )
    # Most contacts belong to one account. Filter those out first to keep the exact count cheap.
    shared_df = (
        contacts_df.groupBy(*contact_keys)
        .agg(
            F.min("passenger_id").alias("least"),
            F.max("passenger_id").alias("greatest"),
        )
        .where(F.col("least") != F.col("greatest"))
    )
    matches_df = join_lookup(
        contacts_df,
        stage(shared_df, scratch),
        contact_keys,
        ["least"],
        how="inner",
        origin=contacts_df,
    )
    matches_df = stage(matches_df.distinct(), scratch)
    valid_contacts_df = (
        matches_df.groupBy(*contact_keys)
        .count()
        .where(F.col("count") <= PLACEHOLDER_ACCOUNTS)
    )
    edges_df = join_lookup(
        matches_df, valid_contacts_df, contact_keys, [], how="inner", origin=matches_df
    )
    return edges_df.select(F.col("passenger_id").alias("a"), F.col("least").alias("b"))
