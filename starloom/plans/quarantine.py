"""Replay quarantined rows: apply corrections, revalidate, and load the rows that pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.columns import FAILED_RULES, LINE_ID, REJECTED_AT, INGESTED_AT_SILVER
from starloom.operators.records import recover_rescued_fields
from starloom.operators.upsert import upsert
from starloom.operators.watermark import with_ingested_micros
from starloom.plans.silver import AS_LANDED, SilverSpec, silver_rows
from starloom.sources.tables import AppendTable, MergeTable
from starloom.streaming.runner import run_available_now

# Released rows use batch IDs high enough never to collide with those of the silver table's stream.
_FIRST_RELEASE_ID = 9_000_000_000


@dataclass(frozen=True)
class Corrections:
    """Corrections to apply to raw rows.

    Attributes:
        recovered: Maps each column to the rescued field used to fill its nulls.
        rewritten: Maps each column to SQL for its new string value. Applied after ``recovered``.
    """

    recovered: Mapping[str, str] = field(default_factory=dict)
    rewritten: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {
            name: F.expr(sql).cast("string") for name, sql in self.rewritten.items()
        }
        return recover_rescued_fields(df, self.recovered).withColumns(exprs)


class Quarantine(AppendTable):
    """Raw rows rejected from a silver table, with a log of those later released."""

    @property
    def released(self) -> AppendTable:
        """The table of released rows, as they were written to silver."""
        return AppendTable(self.path / "_released")

    def held(self) -> DataFrame:
        """Return the rows that are still in quarantine."""
        if not self.released.exists():
            return self.read()
        return self.read().join(
            self.released.read().select(LINE_ID), LINE_ID, "left_anti"
        )


def replay(
    quarantine: Quarantine,
    silver: AppendTable | MergeTable,
    spec: SilverSpec,
    corrections: Corrections,
    load_downstream: Callable[[DataFrame], object],
) -> int:
    """Correct quarantined rows, load those that pass all rules into silver, and return their count.

    Rows keep their original timestamp, so they never overwrite a later version. Watermark-based
    loads therefore miss them, and they are passed to ``load_downstream`` instead. The release is
    logged first and then consumed as a stream, so the next replay completes an interrupted one.
    """
    df = silver_rows(corrections.apply(quarantine.held()), spec, AS_LANDED)
    df = df.withColumn(INGESTED_AT_SILVER, F.col(REJECTED_AT)).drop(
        FAILED_RULES, REJECTED_AT
    )
    release_log = quarantine.released
    draft = release_log.draft(with_ingested_micros(df))
    if released_count := draft.read().count():
        silver.create(draft.schema)
        release_log.publish(draft, release_log.version())
    else:
        draft.discard()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if spec.keys:
            upsert(silver, batch_df, spec.merge_rule)
        else:
            silver.append(batch_df, _FIRST_RELEASE_ID + batch_id)
        load_downstream(batch_df)

    if release_log.exists():
        run_available_now(
            release_log.read_stream(), release_log.checkpoint, process_batch
        )
    return released_count
