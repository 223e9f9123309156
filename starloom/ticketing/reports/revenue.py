"""Revenue reports by airline, geography and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.lookup import join_lookup
from starloom.ticketing.model import DIM_AIRPORTS, DIM_FLIGHTS, FACT_BOOKINGS
from starloom.ticketing.snapshot import Snapshot

# Lead time bands (days from booking to departure), keyed by inclusive lower bound.
LEAD_BANDS = {60: "60+", 30: "30-59", 14: "14-29", 7: "7-13", 0: "0-6"}


def revenue_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by airline and month, using only the latest version of each booking."""
    snapshot = Snapshot(spark, folder)
    bookings_df = snapshot.current(
        "bookings", "passenger_id", "flight_id", "amount", "booking_date"
    )
    return (
        snapshot.with_flight(bookings_df, "airline")
        .groupBy("airline", F.trunc("booking_date", "month").alias("booking_month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct("passenger_id").alias("passengers"),
            F.sum("amount").alias("revenue"),
            F.avg("amount").alias("average_amount"),
        )
    )


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue from the stored star schema by airport, city and country, with a grand total."""
    snapshot = Snapshot(spark, folder)
    airport_key = DIM_AIRPORTS.surrogate_key
    geo_columns = ["country", "city", "airport_id"]
    airport_totals_df = (
        snapshot.stored(FACT_BOOKINGS)
        .groupBy(airport_key)
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("revenue"))
    )
    geo_level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .when(F.grouping("airport_id") == 1, "city")
        .otherwise("airport")
    )
    return (
        join_lookup(
            airport_totals_df, snapshot.stored(DIM_AIRPORTS), [airport_key], geo_columns
        )
        .rollup(*geo_columns)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("revenue").alias("revenue"),
        )
        .select("geo_level", *geo_columns, "fact_rows", "revenue")
    )


def airport_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's daily revenue, rolling seven-calendar-day total and running total."""
    bookings_df = Snapshot(spark, folder).current(
        "bookings", "airport_id", "amount", "booking_date"
    )
    daily_df = (
        bookings_df.dropna(subset=["airport_id", "booking_date"])
        .groupBy("airport_id", "booking_date")
        .agg(
            F.count("*").alias("bookings"),
            F.zeroifnull(F.sum("amount")).alias("revenue"),
        )
    )
    # Each airport partition has one row per day, regardless of booking volume.
    airport_window = Window.partitionBy("airport_id").orderBy(
        F.unix_date("booking_date")
    )
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                airport_window.rangeBetween(-6, Window.currentRow)
            ),
            "running_revenue": F.sum("revenue").over(airport_window),
        }
    )


def booking_lead_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Report each airline's booking share and average fare by lead time from the stored star schema."""
    snapshot = Snapshot(spark, folder)
    facts_df = snapshot.stored(FACT_BOOKINGS)
    flights_df = snapshot.stored(DIM_FLIGHTS)
    lead_days = F.datediff("flight_date", "booking_date")
    band = F.when(lead_days.isNull(), "unknown")
    for min_days, label in LEAD_BANDS.items():
        band = band.when(lead_days >= min_days, label)
    flight_key = DIM_FLIGHTS.surrogate_key
    band_stats_df = (
        join_lookup(
            facts_df,
            flights_df,
            [flight_key],
            ["airline", "flight_date"],
            how="inner",
            origin=facts_df,
        )
        .groupBy("airline", band.otherwise("after").alias("lead_band"))
        .agg(F.count("*").alias("fact_rows"), F.avg("amount").alias("average_amount"))
    )
    share = F.col("fact_rows") / F.sum("fact_rows").over(Window.partitionBy("airline"))
    return band_stats_df.select(
        "airline",
        "lead_band",
        "fact_rows",
        share.alias("share_of_airline"),
        "average_amount",
    )
