import pytest

from starloom import RuleViolation
from starloom.operators import quality
from tests.compare import collect_sorted_rows

RULES = {"has_id": "id IS NOT NULL", "is_positive": "amount > 0"}


@pytest.fixture
def rows(spark):
    values = [(1, "a", 1), (1, "", 1), (1, None, 1), (1, "b", None), (2, None, -1)]
    return spark.createDataFrame(values, "day int, id string, amount int")


def test_splits_valid_and_rejected_rows_treating_null_as_failure(rows):
    assert collect_sorted_rows(quality.filter_valid_rows(rows, RULES), "id") == [
        ("",),
        ("a",),
    ]
    failed_rules = collect_sorted_rows(quality.rejected(rows, RULES), "failed_rules")
    assert failed_rules == [("has_id",), ("has_id,is_positive",), ("is_positive",)]


def test_all_rows_pass_without_rules(rows):
    assert quality.filter_valid_rows(rows, {}).count() == 5
    assert quality.rejected(rows, {}).isEmpty()
    assert quality.count_failures(rows, {}) == {}


def test_row_failing_multiple_rules_is_counted_as_dropped_once(rows):
    assert collect_sorted_rows(quality.compute_rule_metrics(rows, RULES, ["day"])) == [
        (1, "has_id", 3, 1, 1, 2),
        (1, "is_positive", 3, 1, 1, 2),
        (2, "has_id", 0, 1, 0, 1),
        (2, "is_positive", 0, 1, 0, 1),
    ]


def test_violation_message_lists_only_failed_rules(rows):
    failures = quality.count_failures(rows.where("amount = 1"), RULES)
    with pytest.raises(RuleViolation, match=r"^rule has_id is broken by 1 row\(s\)$"):
        quality.require_no_failures(failures)
