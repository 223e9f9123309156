"""Route network reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.graph import find_shortest_paths
from starloom.operators.lookup import join_lookup
from starloom.sources.scratch import create_scratch_folder
from starloom.ticketing.model import DIM_FLIGHTS, FACT_BOOKINGS
from starloom.ticketing.snapshot import Snapshot


def top_routes_per_airline(
    spark: SparkSession, folder: str, top_n: int = 5
) -> DataFrame:
    """Rank each airline's most booked routes in the stored star schema."""
    snapshot = Snapshot(spark, folder)
    flight_key = DIM_FLIGHTS.surrogate_key
    route_columns = ["airline", "origin", "destination"]
    flights_df = snapshot.stored(DIM_FLIGHTS).dropna(subset=route_columns)
    facts_df = snapshot.stored(FACT_BOOKINGS)
    route_stats_df = (
        join_lookup(
            facts_df,
            flights_df,
            [flight_key],
            route_columns,
            how="inner",
            origin=facts_df,
        )
        .groupBy(*route_columns)
        .agg(
            F.count_distinct("booking_id").alias("bookings"),
            F.count_distinct(flight_key).alias("flights"),
            F.sum("amount").alias("revenue"),
        )
    )
    rank_window = Window.partitionBy("airline").orderBy(
        F.desc("bookings"), "origin", "destination"
    )
    return (
        route_stats_df.withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top_n)
        .select(
            "airline",
            "route_rank",
            "origin",
            "destination",
            "bookings",
            "flights",
            "revenue",
        )
    )


def route_fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimum number of legs between each pair of airports connected by current flights."""
    flights_df = Snapshot(spark, folder).current("flights", "origin", "destination")
    return find_shortest_paths(flights_df, create_scratch_folder(spark))
