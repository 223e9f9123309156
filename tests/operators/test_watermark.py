from datetime import datetime

import pytest

from starloom.operators.watermark import (
    ResumePoint,
    filter_after_watermark,
    get_resume_point,
    split_by_time,
)
from starloom.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.support import day, get_physical_plan

# The first timestamp falls in New York's daylight saving time gap.
TIMESTAMPS = [
    "2024-03-10 02:30:00.000001",
    "2024-03-10 02:30:00.000002",
    "2024-03-11 00:00:00",
]


def make_timestamp_df(spark, data_type: str):
    df = spark.createDataFrame(list(enumerate(TIMESTAMPS)), "id int, text string")
    return df.selectExpr("id", f"CAST(text AS {data_type}) AS stamp")


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize(
    "kind, newer", [("timestamp_ntz", 2), ("timestamp", 2), ("date", 1)]
)
def test_load_resumes_strictly_after_watermark_in_any_time_zone(
    spark, configure, zone, kind, newer
):
    configure({"spark.sql.session.timeZone": zone})
    df = make_timestamp_df(spark, kind)
    resume_point = get_resume_point(df.where("id = 0"), "stamp")
    assert filter_after_watermark(df, resume_point.watermark, "stamp").count() == newer


def test_empty_target_returns_initial_resume_point(spark):
    empty_df = make_timestamp_df(spark, "timestamp_ntz").limit(0)
    assert get_resume_point(empty_df, "stamp", "id") == ResumePoint(
        datetime(1900, 1, 1), 0, 0
    )


def test_watermark_filter_is_pushed_down_to_scan(spark, folder):
    staged_df = stage(make_timestamp_df(spark, "timestamp_ntz"), folder)
    assert "GreaterThan(stamp,2024-01-02" in get_physical_plan(
        filter_after_watermark(staged_df, day(2), "stamp")
    )


def test_split_by_time_assigns_boundary_row_to_later_slice(spark):
    slices = split_by_time(
        make_timestamp_df(spark, "timestamp_ntz"),
        "stamp",
        [day(1), datetime(2024, 3, 11)],
    )
    assert [collect_sorted_rows(slice_df, "id") for slice_df in slices] == [
        [],
        [(0,), (1,)],
        [(2,)],
    ]
