"""Match and update conditions for upserts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import named, quoted
from starloom.operators.skew import skew_join_condition


class Replace(Enum):
    """When a source row replaces a stored one, judged by their sequence columns, nulls lowest."""

    IF_GREATER = "{source} > {stored}"
    IF_LESS = "{source} < {stored}"
    IF_DIFFERENT = "{source} <> {stored}"
    ALWAYS = "true"
    NEVER = "false"


@dataclass(frozen=True)
class MergeRule:
    """The configuration of an upsert. Its conditions use the aliases ``source`` and ``stored``.

    Attributes:
        keys: Columns that must be equal for a match.
        sequence: Columns that order a key's versions.
        replace: When a matching stored row is replaced. By default, late-arriving and replayed
            rows are ignored.
        on_update: SQL expressions, by column, that override the source value in an update.
        nulls_match: Whether key columns are compared with null-safe equality.
    """

    keys: tuple[str, ...]
    sequence: tuple[str, ...] = ()
    replace: Replace = Replace.IF_GREATER
    on_update: Mapping[str, str] = field(default_factory=dict)
    nulls_match: bool = False

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a merge needs at least one key column")
        if not self.sequence and self.replace not in (Replace.ALWAYS, Replace.NEVER):
            raise ValueError(f"replacing {self.replace.name} needs sequence columns")

    def matches(self) -> Column:
        return skew_join_condition(
            [named(key, "stored") for key in self.keys],
            [named(key, "source") for key in self.keys],
            self.nulls_match,
        )

    def replaces(self) -> Column:
        def sequence_sql(alias: str) -> str:
            return f"struct({', '.join(f'{alias}.{quoted(name)}' for name in self.sequence)})"

        return F.expr(
            self.replace.value.format(
                source=sequence_sql("source"), stored=sequence_sql("stored")
            )
        )
