"""Apply change data capture (CDC) streams to keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge_rule import MergeRule
from starloom.operators.upsert import upsert
from starloom.sources.tables import MergeTable
from starloom.streaming.runner import run_available_now_into

_AUDIT_UPDATE_EXPRS = {
    "inserted_by": "stored.inserted_by",
    "times_written": "stored.times_written + 1",
}


def apply_changes(
    changes: DataFrame,
    target: MergeTable,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    audit_by: str | None = None,
) -> None:
    """Upsert each key's latest row by ``sequence_by``, tolerating duplicate and out-of-order rows.

    ``audit_by`` names a column that identifies the source batch. The target replaces it with the
    batch that inserted each key (``inserted_by``) and how many wrote it (``times_written``).
    """
    if audit_by is not None:
        audit_columns = {"inserted_by": F.col(audit_by), "times_written": F.lit(1)}
        changes = changes.withColumns(audit_columns).drop(audit_by)
    rule = MergeRule(
        tuple(keys),
        tuple(sequence_by),
        on_update=_AUDIT_UPDATE_EXPRS if audit_by else {},
    )
    target.create(changes.schema)
    run_available_now_into(
        changes, target, lambda batch_df, _: upsert(target, batch_df, rule)
    )
