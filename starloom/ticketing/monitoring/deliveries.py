"""Monitor source deliveries for freshness, schema drift and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.columns import ARRIVAL_ORDER, LANDED_AT
from starloom.functions.casts import parse_date, parse_number
from starloom.operators.deliveries import (
    delivery_statistics,
    summarize_rescued_fields,
    find_conflicting_duplicates,
)
from starloom.operators.latest import earliest
from starloom.operators.quality import passes_all_rules
from starloom.operators.stack import union_with_label
from starloom.sources.scratch import create_scratch_folder
from starloom.ticketing.model import ATTRIBUTES, COLUMNS, ID_COLUMNS, SILVER
from starloom.ticketing.snapshot import Snapshot


def delivery_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check each source's deliveries for gaps, volume anomalies and duplicate file loads."""
    return delivery_statistics(
        _union_sources(Snapshot(spark, folder)), "source_name", "natural_id"
    )


def bronze_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the unexpected fields in each source's rescued data and when they first appeared."""
    snapshot = Snapshot(spark, folder)
    return union_with_label(
        "source_name",
        {name: summarize_rescued_fields(snapshot.bronze(name)) for name in COLUMNS},
    )


def cdc_tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with conflicting versions in one delivery, which timestamps alone cannot order."""
    sources_df = _union_sources(Snapshot(spark, folder))
    return find_conflicting_duplicates(
        sources_df,
        ["source_name", "natural_id"],
        ["values"],
        create_scratch_folder(spark),
    )


def booking_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the delay in days until bookings first land, to tell when a booking date is complete."""
    bookings_df = Snapshot(spark, folder).valid("bookings")
    bookings_df = bookings_df.select("booking_id", *ARRIVAL_ORDER, "booking_date")
    days_late = F.datediff(F.to_date(LANDED_AT), parse_date(F.col("booking_date")))
    histogram_df = (
        earliest(bookings_df, ["booking_id"], ARRIVAL_ORDER)
        .groupBy(days_late.alias("days_late"))
        .agg(F.count("*").alias("bookings"))
    )
    # The windows have one row per days_late value, so the date range bounds their size, not the volume.
    is_known = F.col("days_late").isNotNull()
    total_window = Window.partitionBy(is_known)
    cumulative_window = total_window.orderBy("days_late")
    share = F.sum("bookings").over(cumulative_window) / F.sum("bookings").over(
        total_window
    )
    return histogram_df.withColumn("cumulative_share", F.when(is_known, share))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile booking row counts and amounts per landing day across bronze, silver and facts."""
    snapshot = Snapshot(spark, folder)
    landing_day = F.to_date(LANDED_AT).alias("landing_day")
    is_valid = F.col("valid")
    validated_df = snapshot.bronze("bookings").select(
        landing_day,
        passes_all_rules(SILVER["bookings"].rules).alias("valid"),
        parse_number(F.col("amount")).alias("amount"),
    )
    landed_totals_df = validated_df.groupBy("landing_day").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_valid).alias("dropped_rows"),
        F.count_if(is_valid).alias("silver_rows"),
        F.sum("amount").alias("bronze_amount"),
        F.sum(F.when(is_valid, F.col("amount"))).alias("silver_amount"),
    )
    fact_totals_df = (
        snapshot.current("bookings", "amount", LANDED_AT)
        .groupBy(landing_day)
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("fact_amount"))
    )
    fact_rows = F.zeroifnull("fact_rows")
    return landed_totals_df.join(fact_totals_df, "landing_day", "left").select(
        "landing_day",
        "bronze_rows",
        "dropped_rows",
        "silver_rows",
        (F.col("silver_rows") - fact_rows).alias("superseded_rows"),
        fact_rows.alias("fact_rows"),
        "bronze_amount",
        "silver_amount",
        "fact_amount",
    )


def _union_sources(snapshot: Snapshot) -> DataFrame:
    def read_source(source: str) -> DataFrame:
        natural_id = F.col(ID_COLUMNS[source]).alias("natural_id")
        values = F.array(*ATTRIBUTES[source]).alias("values")
        return snapshot.bronze(source).select(natural_id, *ARRIVAL_ORDER, values)

    return union_with_label(
        "source_name", {source: read_source(source) for source in COLUMNS}
    )
