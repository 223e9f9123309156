"""Row-level data quality rules.

Rules map names to SQL conditions. A row violates a rule if the condition is false or null.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.columns import FAILED_RULES

Rules = Mapping[str, str]


class RuleViolation(Exception):
    """Raised when rows violate mandatory rules. ``failures`` has the row count per failed rule."""

    def __init__(self, failures: Mapping[str, int]) -> None:
        self.failures = dict(failures)
        messages = (
            f"rule {name} is broken by {count} row(s)"
            for name, count in failures.items()
        )
        super().__init__("; ".join(messages))


def passes_all_rules(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether a row passes every rule."""
    return F.coalesce(_conjunction(rules), F.lit(False))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Simple predicates are pushed down to the scan."""
    return df.where(_conjunction(rules))


def rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the names of those rules in ``failed_rules``."""
    names = [
        F.when(_violates_rule(condition), name) for name, condition in rules.items()
    ]
    return df.where(~passes_all_rules(rules)).withColumn(
        FAILED_RULES, F.concat_ws(",", *names)
    )


def failure_count_exprs(rules: Rules) -> list[Column]:
    """Return one failure count per rule, aliased to the rule name, for ``agg`` or ``observe``."""
    return [
        F.count_if(_violates_rule(condition)).alias(name)
        for name, condition in rules.items()
    ]


def count_failures(df: DataFrame, rules: Rules) -> dict[str, int]:
    """Count the rows that fail each rule."""
    return df.agg(*failure_count_exprs(rules)).first().asDict() if rules else {}


def require_no_failures(failures: Mapping[str, int]) -> None:
    """Raise ``RuleViolation``, listing the failed rules, if any count is nonzero."""
    violations = {name: count for name, count in failures.items() if count}
    if violations:
        raise RuleViolation(violations)


def compute_rule_metrics(
    df: DataFrame, rules: Rules, group_cols: Sequence[str]
) -> DataFrame:
    """For each group and rule, count rows that pass it, fail it, fail only it, or fail any rule."""
    num_failures = sum(
        _violates_rule(condition).cast("int") for condition in rules.values()
    )
    per_rule = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(~_violates_rule(condition)).alias("passed_rows"),
            F.count_if(_violates_rule(condition)).alias("failed_rows"),
            F.count_if(_violates_rule(condition) & (num_failures == 1)).alias(
                "only_failure_rows"
            ),
            F.count_if(num_failures > 0).alias("dropped_rows"),
        )
        for name, condition in rules.items()
    ]
    metrics = df.groupBy(*group_cols).agg(F.array(*per_rule).alias("_rules"))
    return metrics.select(*group_cols, F.inline("_rules"))


def _violates_rule(condition: str) -> Column:
    return ~F.coalesce(F.expr(condition), F.lit(False))


def _conjunction(rules: Rules) -> Column:
    return reduce(operator.and_, map(F.expr, rules.values()), F.lit(True))
