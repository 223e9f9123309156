"""Sketch-based approximations for statistics whose exact computation would shuffle every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import LANDED_AT
from starloom.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    merged_distinct_estimate,
    profile_columns,
)
from starloom.operators.skew import HOT_KEY_THRESHOLD
from starloom.operators.stack import union_with_label
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import AppendTable
from starloom.ticketing.model import COLUMNS, ID_COLUMNS, DIMENSION_SOURCES
from starloom.ticketing.snapshot import Snapshot

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / _ACCURACY.
_ACCURACY = 2000


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source column of the bronze tables, to help choose keys and quality rules."""
    snapshot = Snapshot(spark, folder)
    profiles = {
        source: profile_columns(snapshot.bronze(source), columns)
        for source, columns in COLUMNS.items()
    }
    return union_with_label("source_name", profiles)


def approx_hot_join_keys(
    spark: SparkSession, folder: str, threshold: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find the passenger, flight and airport ids that are frequent enough to cause join skew."""
    bookings_df = Snapshot(spark, folder).bronze("bookings")
    return find_frequent_values(
        bookings_df, [ID_COLUMNS[source] for source in DIMENSION_SOURCES], threshold
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each airline's median and upper amount percentiles, for use as outlier thresholds."""
    snapshot = Snapshot(spark, folder)
    priced_df = snapshot.current("bookings", "flight_id", "amount").dropna(
        subset=["amount"]
    )
    airline_stats_df = (
        snapshot.with_flight(priced_df, "airline")
        .groupBy("airline")
        .agg(
            F.count("*").alias("bookings"),
            F.min("amount").alias("min_amount"),
            F.percentile_approx("amount", list(QUANTILES.values()), _ACCURACY).alias(
                "quantiles"
            ),
            F.max("amount").alias("max_amount"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return airline_stats_df.select(
        "airline", "bookings", "min_amount", *quantiles, "max_amount"
    )


def approx_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each airport's distinct passengers per landing month and overall (null month)."""
    sketch_table = AppendTable(create_scratch_folder(spark) / "passenger_sketches")
    sketch_table.append(
        passenger_sketches(Snapshot(spark, folder).valid("bookings")), batch=0
    )
    return merge_passenger_estimates(sketch_table.read())


def passenger_sketches(bookings_df: DataFrame) -> DataFrame:
    """Build passenger sketches per airport and month. Later loads only append their own sketches."""
    month = F.trunc(F.to_date(LANDED_AT), "month").alias("landing_month")
    return (
        bookings_df.dropna(subset=["airport_id"])
        .groupBy("airport_id", month)
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(F.col("passenger_id")).alias("sketch"),
        )
    )


def merge_passenger_estimates(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches from any number of loads into monthly and overall estimates."""
    group_columns = ["airport_id", "landing_month"]
    return sketches_df.groupingSets(
        [group_columns, ["airport_id"]], *group_columns
    ).agg(
        F.sum("rows").alias("booking_rows"),
        merged_distinct_estimate("sketch").alias("approx_passengers"),
    )
