import pytest

from starloom.operators.history import build_scd2_history, with_member_as_of
from tests.compare import collect_sorted_rows
from tests.support import day


@pytest.fixture
def bronze(spark):
    rows = [
        ("a", None, day(2), 1),
        ("a", "overruled", day(3), 2),
        ("a", None, day(3), 3),
        ("a", "x", day(4), 4),
        ("a", None, day(6), 5),
        (None, "nobody", day(1), 6),
    ]
    schema = "id string, name string, landed_at timestamp_ntz, line_id int"
    return spark.createDataFrame(rows, schema)


def test_scd2_skips_unchanged_records_and_versions_reverted_values(bronze):
    assert collect_sorted_rows(build_scd2_history(bronze, ["id"], ["name"])) == [
        ("a", 1, None, day(2), day(4)),
        ("a", 2, "x", day(4), day(6)),
        ("a", 3, None, day(6), None),
    ]


def test_as_of_join_matches_version_from_landed_at_inclusive(spark, bronze, folder):
    facts = [("a", day(1)), ("a", day(4)), ("a", day(5)), ("a", day(5)), (None, day(9))]
    facts_df = spark.createDataFrame(facts, "id string, landed_at timestamp_ntz")
    result_df = with_member_as_of(facts_df, bronze, ["id"], ["name"], folder)
    assert collect_sorted_rows(
        result_df, "landed_at", "known.landed_at", "current.landed_at"
    ) == [
        (day(1), None, day(6)),
        (day(4), day(4), day(6)),
        (day(5), day(4), day(6)),
        (day(5), day(4), day(6)),
        (day(9), None, None),
    ]


def test_as_of_join_resolves_every_timestamp_in_long_history(spark, folder):
    landed_at_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS landed_at"
    bronze_df = spark.range(0, 3000, 3).selectExpr(
        "'a' AS key", "id line_id", "id minute", landed_at_expr
    )
    facts_df = spark.range(-1, 3005).selectExpr("'a' AS key", "id", landed_at_expr)
    result_df = with_member_as_of(facts_df, bronze_df, ["key"], ["minute"], folder)
    expected = [(-1, None)] + [
        (minute, min(minute // 3 * 3, 2997)) for minute in range(3005)
    ]
    assert collect_sorted_rows(result_df, "id", "known.minute") == expected
