from pyspark.sql import functions as F

from starloom.operators.latest import earliest, get_latest_records
from tests.compare import collect_sorted_rows
from tests.support import get_physical_plan

SCHEMA = "key string, day int, line int, value string"
ROWS = [("a", 1, 9, "first"), ("a", 2, 1, "x"), ("a", 2, 2, None), (None, None, 1, "y")]


def test_latest_and_earliest_return_whole_records_including_nulls(spark):
    df = spark.createDataFrame([*ROWS, (None, 0, 0, "z")], SCHEMA)
    latest_df = get_latest_records(df, ["key"], ["day", "line"], versions=F.count("*"))
    assert collect_sorted_rows(latest_df) == [
        ("a", 2, 2, None, 3),
        (None, 0, 0, "z", 2),
    ]
    assert collect_sorted_rows(earliest(df, ["key"], ["day", "line"])) == [
        ROWS[0],
        ROWS[3],
    ]


def test_tie_breaking_is_independent_of_row_order(spark):
    tied_rows = [("a", 1, 1, value) for value in "bca"]
    for rows in (tied_rows, tied_rows[::-1]):
        assert collect_sorted_rows(
            get_latest_records(spark.createDataFrame(rows, SCHEMA), ["key"], ["day"])
        ) == [tied_rows[1]]


def test_partial_aggregation_runs_before_single_shuffle(spark):
    plan = get_physical_plan(
        get_latest_records(spark.createDataFrame(ROWS, SCHEMA), ["key"], ["day"])
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
