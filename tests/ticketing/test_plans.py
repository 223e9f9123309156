"""Check the query plan properties that the jobs need to scale to large tables."""

import re

import pytest

from starloom.ticketing.expected import with_shared_ctes
from starloom.ticketing.jobs import discover_jobs
from starloom.ticketing.model import COLUMNS
from starloom.ticketing.silver.rules import (
    BOOKING_RULES,
    build_lakehouse_with_quarantine,
)
from starloom.ticketing.snapshot import Snapshot
from tests.compare import assert_matches_sql, assert_matches_statement
from tests.support import get_physical_plan, count_rows_scanned

JOBS = discover_jobs()
LOAD_JOBS = [
    "gold_star_incremental_run",
    "silver_business_materialized",
    "stream_fact_upsert",
]


def test_star_lookup_prunes_columns_and_avoids_shuffle(spark, samples, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(JOBS["fact_star_lookup"](spark, str(samples / "sf0.001")))
    assert "hashpartitioning" not in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "booking_id" in read_schemas
    assert "rescued_data" not in read_schemas
    assert "full_name" not in read_schemas


@pytest.mark.parametrize("job", LOAD_JOBS)
def test_load_results_are_unchanged_with_auto_broadcast_disabled(
    spark, snapshots, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_statement(spark, JOBS[job], snapshots["odd"])


def test_single_day_filter_skips_most_compacted_fact_rows(spark, samples):
    facts_df = JOBS["fact_compaction"](spark, str(samples / "sf0.01"), files=8)
    single_day_df = facts_df.where("booking_date = '2024-01-10'")
    assert (
        0
        < single_day_df.count()
        <= count_rows_scanned(single_day_df)
        < facts_df.count() / 3
    )


def test_quarantine_load_writes_exactly_the_valid_bookings_to_silver(spark, snapshots):
    lakehouse = build_lakehouse_with_quarantine(
        Snapshot(spark, str(snapshots["odd"])), BOOKING_RULES
    )
    silver_df = (
        lakehouse.silver("bookings").read().select("line_id", *COLUMNS["bookings"])
    )
    expected_sql = with_shared_ctes(
        f"SELECT {', '.join(silver_df.columns)} FROM valid_bookings"
    )
    assert_matches_sql(silver_df, expected_sql, snapshots["odd"])
