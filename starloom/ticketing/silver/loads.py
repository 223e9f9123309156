"""Backfills of the silver tables from a snapshot's bronze rows."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import LINE_ID, LINEAGE_COLUMNS, INGESTED_AT_SILVER
from starloom.functions.times import timestamp_literal
from starloom.operators.quality import RuleViolation
from starloom.operators.stack import union_with_label
from starloom.plans.silver import AS_LANDED, silver_rows
from starloom.ticketing.model import BUSINESS, COLUMNS, DIMENSION_SOURCES, SILVER
from starloom.ticketing.snapshot import DECEMBER, MID_YEAR, RUN_CLOCKS, Snapshot

log = logging.getLogger(__name__)


def silver_bookings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the year's bookings into silver in two runs, casting, validating and timestamping them."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    for run in snapshot.backfill(lakehouse, ["bookings"], [MID_YEAR]):
        failures = lakehouse.update_silver(AS_LANDED)["bookings"]
        log.info("run %d dropped bookings by rule: %s", run, failures)
    return (
        lakehouse.silver("bookings")
        .read()
        .select(LINE_ID, *COLUMNS["bookings"], INGESTED_AT_SILVER)
    )


def silver_flights_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of every flight into silver, over two runs of the bronze stream."""
    return _load_current_members(Snapshot(spark, folder), "flights")


def silver_passengers_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of every passenger into silver, over two runs of the bronze stream."""
    return _load_current_members(Snapshot(spark, folder), "passengers")


def silver_airports_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of every airport into silver, over two runs of the bronze stream."""
    return _load_current_members(Snapshot(spark, folder), "airports")


def silver_layer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update all five silver tables three times, and count the rows with each run's timestamp."""
    snapshot = Snapshot(spark, folder)
    lakehouse = snapshot.lakehouse()
    run_summaries = []
    for run in snapshot.backfill(lakehouse, list(SILVER), [MID_YEAR, DECEMBER]):
        run_timestamp = RUN_CLOCKS[run - 1]
        lakehouse.update_silver(run_timestamp, set_aside=DIMENSION_SOURCES)
        tables = {
            name: lakehouse.silver(name).read() for name in (*SILVER, BUSINESS.name)
        }
        counts = {
            name: _count_stamped(df, run_timestamp) for name, df in tables.items()
        }
        run_summaries.append(
            union_with_label("table_name", counts).select(
                F.lit(run).alias("update_no"), "*"
            )
        )
    return reduce(DataFrame.unionByName, run_summaries)


def bronze_rescue_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver bookings, recovering fields affected by schema drift from the rescued data.

    Missing amounts are filled from the rescued ``Amount`` field, and ``channel`` becomes a column.
    Rows that were loaded twice are deduplicated.
    """
    snapshot = Snapshot(spark, folder)
    spec = replace(
        SILVER["bookings"], recovered={"amount": "Amount", "channel": "channel"}
    )
    bronze_df = snapshot.bronze("bookings").withColumn(
        "amount_was_missing", F.isnull("amount")
    )
    recovered_df = silver_rows(bronze_df, spec, AS_LANDED).select(
        LINE_ID,
        "booking_id",
        "amount",
        (F.col("amount_was_missing") & F.col("amount").isNotNull()).alias(
            "amount_recovered"
        ),
        "channel",
        "booking_date",
        INGESTED_AT_SILVER,
    )
    target = snapshot.lakehouse().silver("bookings_with_channel")
    target.replace(recovered_df.distinct())
    return target.read()


def _load_current_members(snapshot: Snapshot, source: str) -> DataFrame:
    """Load a dimension source. If a run fails on null ids, retry with those rows quarantined."""
    lakehouse = snapshot.lakehouse()
    for run in snapshot.backfill(lakehouse, [source], [MID_YEAR]):
        try:
            lakehouse.update_silver(AS_LANDED)
        except RuleViolation as violation:
            log.warning(
                "run %d of %s failed (%s); setting the rows aside",
                run,
                source,
                violation,
            )
            lakehouse.update_silver(AS_LANDED, set_aside=[source])
    return lakehouse.silver(source).read().drop(*LINEAGE_COLUMNS)


def _count_stamped(df: DataFrame, run_timestamp: datetime) -> DataFrame:
    timestamp_columns = [
        F.col(name) for name in df.columns if name.endswith(INGESTED_AT_SILVER)
    ]
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(timestamp_literal(run_timestamp).isin(timestamp_columns)).alias(
            "stamped_rows"
        ),
    )
