"""Jobs that report on silver-layer validation and type casting of bronze rows."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.columns import ARRIVAL_ORDER, FAILED_RULES, LANDED_AT, LINE_ID
from starloom.operators import quality
from starloom.operators.casting import find_unparseable_values
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import LookupSpec, join_lookup, join_lookups
from starloom.operators.stack import union_with_label
from starloom.plans.lakehouse import Lakehouse, Model
from starloom.plans.quarantine import Corrections
from starloom.plans.silver import (
    AS_LANDED,
    SilverSpec,
    get_rejected_rows,
    get_typed_rows,
)
from starloom.session import run_concurrently
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder, stage
from starloom.ticketing.model import FACT_BOOKINGS, DIMENSION_SOURCES, SILVER, TICKETING
from starloom.ticketing.snapshot import Snapshot

log = logging.getLogger(__name__)

BOOKING_RULES = SILVER["bookings"].rules
PRICED_BOOKING_RULES = {**BOOKING_RULES, "rule3": "amount IS NOT NULL"}

# Some source systems use a different field name, and some use a decimal comma.
AMOUNT_CORRECTIONS = Corrections(
    {"amount": "Amount"}, {"amount": "replace(amount, ',', '.')"}
)

# line_id breaks ties between a replayed row and an existing row from the same delivery.
_FACT_BOOKINGS_WITH_LINE_ID = replace(
    FACT_BOOKINGS, columns=(*FACT_BOOKINGS.columns, LINE_ID), links=()
)


def booking_rule_metrics(
    spark: SparkSession, folder: str, rules: quality.Rules = BOOKING_RULES
) -> DataFrame:
    """Count passed, failed and dropped booking rows per delivery and rule."""
    bookings_df = get_typed_rows(
        Snapshot(spark, folder).bronze("bookings"), SILVER["bookings"]
    )
    return quality.compute_rule_metrics(bookings_df, rules, [LANDED_AT])


def booking_quarantine(
    spark: SparkSession, folder: str, rules: quality.Rules = BOOKING_RULES
) -> DataFrame:
    """Load valid bookings, quarantine the rest, and return the raw rejected rows with reasons."""
    return _read_quarantine(
        build_lakehouse_with_quarantine(Snapshot(spark, folder), rules)
    )


def quarantine_replay_to_fact(
    spark: SparkSession,
    folder: str,
    rules: quality.Rules = PRICED_BOOKING_RULES,
    corrections: Corrections = AMOUNT_CORRECTIONS,
) -> DataFrame:
    """Correct quarantined bookings and replay those that now pass into silver and the fact table.

    Returns each quarantined line, whether it was released, and its booking's final fact values.
    """
    lakehouse = build_lakehouse_with_quarantine(Snapshot(spark, folder), rules)
    lakehouse.load_gold(since=datetime.min)
    lakehouse.replay("bookings", corrections)

    lines_df = _read_quarantine(lakehouse).withColumn("raw_amount", F.col("amount"))
    lines_df = get_typed_rows(corrections.apply(lines_df), SILVER["bookings"])
    report_columns = [LINE_ID, "booking_id", "raw_amount", FAILED_RULES]
    lines_df = stage(
        lines_df.select(*report_columns, "amount").distinct(),
        create_scratch_folder(spark),
    )
    quarantine = lakehouse.rejected("bookings")
    unreleased_df = (
        (quarantine.held() if quarantine.exists() else lines_df)
        .select(LINE_ID)
        .distinct()
    )
    fact_columns = {"fact_line_id": LINE_ID, "fact_amount": "amount"}
    facts_df = lakehouse.gold(_FACT_BOOKINGS_WITH_LINE_ID.name).read()
    lookups = [
        LookupSpec(unreleased_df, [LINE_ID], {"held": LINE_ID}),
        LookupSpec(facts_df, ["booking_id"], fact_columns),
    ]
    lines_df = join_lookups(lines_df, lookups, origin=lines_df)
    return lines_df.select(
        *report_columns, F.isnull("held").alias("released"), "amount", *fact_columns
    )


def build_lakehouse_with_quarantine(
    snapshot: Snapshot, rules: quality.Rules
) -> Lakehouse:
    """Create a lakehouse with valid bookings in silver and rejected bookings in quarantine."""
    bookings_spec = replace(SILVER["bookings"], drop_unless=rules)
    model = Model(
        TICKETING.sources, (bookings_spec,), facts=(_FACT_BOOKINGS_WITH_LINE_ID,)
    )
    lakehouse = snapshot.lakehouse(model=model)
    for _ in snapshot.backfill(lakehouse, ["bookings"], cuts=[]):
        lakehouse.update_silver(AS_LANDED, set_aside=["bookings"])
    return lakehouse


def booking_rejection_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the impact of dropping each rejected booking line, to help prioritise corrections.

    A line is ``untraceable`` if it has no booking id, ``booking_lost`` if its booking has no valid
    row, ``amendment_lost`` if it arrived after all valid rows, and ``superseded`` otherwise. The
    passenger id of the booking's latest valid row is suggested in place of the missing one.
    """
    snapshot = Snapshot(spark, folder)
    rejected_df = quality.rejected(snapshot.bronze("bookings"), BOOKING_RULES)
    lines_df = rejected_df.select(LINE_ID, "booking_id", LANDED_AT).distinct()
    lines_df = stage(lines_df, create_scratch_folder(spark))

    valid_df = snapshot.valid("bookings").select(
        "booking_id", "passenger_id", *ARRIVAL_ORDER
    )
    affected_ids_df = lines_df.select("booking_id").distinct()
    versions_df = join_lookup(
        valid_df, affected_ids_df, ["booking_id"], [], how="inner", origin=valid_df
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    latest_df = get_latest_records(
        versions_df, ["booking_id"], ARRIVAL_ORDER
    ).withColumn("arrival", arrival)
    impact = (
        F.when(F.isnull("booking_id"), "untraceable")
        .when(F.isnull("arrival"), "booking_lost")
        .when(arrival > F.col("arrival"), "amendment_lost")
        .otherwise("superseded")
    )
    joined_df = join_lookup(
        lines_df,
        latest_df,
        ["booking_id"],
        ["arrival", "passenger_id"],
        origin=lines_df,
    )
    return joined_df.select(
        *lines_df.columns,
        impact.alias("impact"),
        F.col("passenger_id").alias("suggested_passenger_id"),
    )


def strict_typing_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts and dates that fail a strict cast and silently become null in a lenient one."""
    snapshot = Snapshot(spark, folder)
    booking_failures_df, flight_failures_df = (
        find_unparseable_values(snapshot.bronze(source), SILVER[source].types)
        for source in ("bookings", "flights")
    )
    return booking_failures_df.unionByName(flight_failures_df)


def dimension_key_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate monthly updates of the dimension sources without quarantining null-key rows.

    The first update containing a null key fails entirely and blocks all later updates.
    """
    snapshot = Snapshot(spark, folder)
    scratch_folder = create_scratch_folder(spark)

    def simulate_updates(source: str) -> DataFrame:
        return _monthly_updates(snapshot.bronze(source), SILVER[source], scratch_folder)

    updates_by_source = dict(
        zip(
            DIMENSION_SOURCES,
            run_concurrently(spark, simulate_updates, DIMENSION_SOURCES),
        )
    )
    cumulative_window = Window.partitionBy("source_name").orderBy("update_month")
    members_after = F.zeroifnull(F.sum("new_members").over(cumulative_window))
    report_df = union_with_label("source_name", updates_by_source).withColumn(
        "members_after", members_after
    )
    return report_df.drop("new_members")


def _read_quarantine(lakehouse: Lakehouse) -> DataFrame:
    """Read the quarantined bookings. The table does not exist until a row has been rejected."""
    quarantine = lakehouse.rejected("bookings")
    empty_df = get_rejected_rows(
        lakehouse.bronze("bookings").read().limit(0), SILVER["bookings"]
    )
    return (
        quarantine.read().select(*empty_df.columns) if quarantine.exists() else empty_df
    )


def _monthly_updates(
    bronze_df: DataFrame, spec: SilverSpec, scratch_folder: StoragePath
) -> DataFrame:
    (rule,) = spec.rules
    month = F.col("update_month")
    df = bronze_df.withColumn("update_month", F.trunc(F.to_date(LANDED_AT), "month"))
    count_exprs = [
        F.count("*").alias("input_rows"),
        *quality.failure_count_exprs(spec.rules),
    ]
    updates_df = stage(df.groupBy(month).agg(*count_exprs), scratch_folder)

    failed_month = F.lit(_find_first_failed_month(updates_df, spec)).cast("date")
    is_applied = failed_month.isNull() | (month < failed_month)
    status = (
        F.when(is_applied, "applied")
        .when(month == failed_month, "failed")
        .otherwise("blocked")
    )
    first_seen_df = (
        df.where(is_applied).groupBy(*spec.keys).agg(F.min(month).alias("update_month"))
    )
    new_members_df = first_seen_df.groupBy(month).agg(F.count("*").alias("new_members"))
    updates_df = updates_df.withColumnRenamed(rule, "null_key_rows").withColumn(
        "status", status
    )
    return updates_df.join(new_members_df, "update_month", "left")


def _find_first_failed_month(updates_df: DataFrame, spec: SilverSpec) -> date | None:
    """Return the first month whose counts (one row per month) fail the silver quality check."""
    for update in sorted(updates_df.collect()):
        try:
            quality.require_no_failures({rule: update[rule] for rule in spec.rules})
        except quality.RuleViolation as violation:
            log.warning("%s fails in %s: %s", spec.name, update.update_month, violation)
            return update.update_month
    return None
