"""Audit and maintenance jobs for a snapshot's stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import LANDED_AT
from starloom.functions.times import timestamp_literal
from starloom.operators.stack import union_with_label
from starloom.operators.watermark import get_resume_point
from starloom.plans.dimension import DimensionSpec
from starloom.plans.fact import FactSpec, Link, load_fact
from starloom.plans.upkeep import (
    compact,
    compute_control_totals,
    validate_surrogate_keys,
    preview_merge,
    remove_duplicates,
    repair_keys,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import create_scratch_folder, stage
from starloom.ticketing.model import DIMENSIONS, FACT_BOOKINGS, ID_COLUMNS
from starloom.ticketing.snapshot import Snapshot


def gold_high_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each gold table's high watermark and the number of pending bronze rows beyond it.

    Rows that landed exactly at the watermark are counted separately, since a load skips them.
    """
    snapshot = Snapshot(spark, folder)

    def compute_backlog(spec: DimensionSpec | FactSpec) -> tuple[str, DataFrame]:
        surrogate_key = spec.surrogate_key if isinstance(spec, DimensionSpec) else None
        resume_point = get_resume_point(
            snapshot.stored(spec), spec.stamp, surrogate_key
        )
        watermark = timestamp_literal(resume_point.watermark)
        is_pending = F.col(LANDED_AT) > watermark
        recent_df = snapshot.bronze(spec.source).where(F.col(LANDED_AT) >= watermark)
        return f"prior_{spec.name}", recent_df.agg(
            F.lit(resume_point.rows).cast("bigint").alias("stored_rows"),
            watermark.alias("watermark"),
            F.lit(resume_point.highest_key if surrogate_key else None)
            .cast("bigint")
            .alias("max_surrogate_key"),
            F.count_if(is_pending).alias("pending_rows"),
            F.count_if(~is_pending).alias("boundary_rows"),
            F.count_distinct(F.when(is_pending, F.col(ID_COLUMNS[spec.source]))).alias(
                "pending_ids"
            ),
        )

    return union_with_label(
        "target_table",
        dict(run_concurrently(spark, compute_backlog, (*DIMENSIONS, FACT_BOOKINGS))),
    )


def fact_merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the effect of a full merge on each booking, including changes the watermark skips."""
    snapshot = Snapshot(spark, folder)
    return preview_merge(
        snapshot.silver("bookings"), snapshot.stored(FACT_BOOKINGS), FACT_BOOKINGS
    )


def fact_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fact row counts and amounts by dimension and surrogate key validation result."""
    snapshot = Snapshot(spark, folder)

    def validate_link(link: Link) -> DataFrame:
        validated_df = validate_surrogate_keys(
            snapshot.stored(FACT_BOOKINGS), snapshot.stored(link.dimension), link
        )
        return validated_df.select(
            "verdict", F.col(ID_COLUMNS[link.dimension.source]).alias("id"), "amount"
        )

    return (
        union_with_label(
            "dimension",
            {
                link.dimension.source: validate_link(link)
                for link in FACT_BOOKINGS.links
            },
        )
        .groupBy("dimension", "verdict")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("amount").alias("total_amount"),
        )
    )


def fact_late_dimension_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair stored facts that have late-arriving dimensions or incorrect surrogate keys."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.lakehouse(FACT_BOOKINGS).gold(FACT_BOOKINGS.name)
    return repair_keys(target, snapshot.dimensions(), FACT_BOOKINGS)


def fact_dedup_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored fact table to one row per booking, so that merges are unambiguous."""
    target = Snapshot(spark, folder).lakehouse(FACT_BOOKINGS).gold(FACT_BOOKINGS.name)
    return remove_duplicates(target, FACT_BOOKINGS)


def fact_compaction(
    spark: SparkSession, folder: str, num_files: int | None = None
) -> DataFrame:
    """Compact the stored fact table, sorting by booking date to enable data skipping."""
    target = Snapshot(spark, folder).lakehouse(FACT_BOOKINGS).gold(FACT_BOOKINGS.name)
    compact(target, ["booking_date"], num_files)
    return target.read()


def catalog_fact_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Register the fact table in the catalog and query control totals after each maintenance step.

    The load, key repair and compaction each update the catalog entry automatically.
    """
    snapshot = Snapshot(spark, folder)
    scratch = create_scratch_folder(spark)
    table_name = f"{snapshot.schema('gold')}.{FACT_BOOKINGS.name}"
    dimensions = snapshot.dimensions()
    target = snapshot.lakehouse().gold(table_name)

    def stage_control_totals() -> DataFrame:
        totals_df = compute_control_totals(
            spark.table(table_name), FACT_BOOKINGS, "amount", by="booking_date"
        )
        return stage(totals_df, scratch)

    target.replace(snapshot.stored(FACT_BOOKINGS))
    totals_by_stage = {"published": stage_control_totals()}
    load_fact(snapshot.silver("bookings"), dimensions, target, FACT_BOOKINGS)
    totals_by_stage["loaded"] = stage_control_totals()
    repair_keys(target, dimensions, FACT_BOOKINGS)
    totals_by_stage["repaired"] = stage_control_totals()
    compact(target, FACT_BOOKINGS.keys)
    target.discard_superseded()
    totals_by_stage["compacted"] = stage_control_totals()

    count_columns = [
        "fact_rows",
        F.col("distinct_keys").alias("bookings"),
        "fully_keyed_rows",
    ]
    return union_with_label("stage", totals_by_stage).select(
        "stage", "booking_date", *count_columns, "total_amount"
    )
