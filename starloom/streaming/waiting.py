"""Buffer streaming rows until the dimension member they reference arrives on another stream.

A watermarked stream-stream join would evict old members from its state and drop late data. Instead,
first arrivals and outcomes are stored in tables, and an outcome is updated if an earlier arrival
is received out of order, so the result does not depend on the order the streams are read in.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_micros
from starloom.operators.lookup import join_lookup
from starloom.operators.merge_rule import MergeRule, Replace
from starloom.operators.upsert import upsert
from starloom.sources.scratch import create_scratch_folder, stage_with_metrics
from starloom.sources.tables import MergeTable
from starloom.streaming.runner import run_available_now_into

READY = "ready"
WAITED = "waited"
WAITING = "waiting"
EXPIRED = "expired"

# The deadline is stored as an integer so that re-evaluation can skip the files of old rows.
DEADLINE = "deadline_micros"

_OUTCOME_COLUMNS = ("outcome", "released_at")


@dataclass(frozen=True)
class WaitSpec:
    """Rows keyed by ``row_id`` wait for a member, with a ``patience`` timeout in event ``time``."""

    row_id: str
    member_id: str
    time: str
    patience: timedelta


def wait_for_members(
    stream: DataFrame,
    members: DataFrame,
    arrivals: MergeTable,
    outcomes: MergeTable,
    spec: WaitSpec,
) -> None:
    """Store every row with its ``outcome`` and ``released_at`` timestamp.

    A row is ``READY`` if its member arrived first, ``WAITED`` if it arrived by the deadline,
    ``EXPIRED`` once members have arrived past the deadline, and ``WAITING`` until then. Each batch
    re-evaluates only the waiting rows and those whose member's first arrival it changed.
    """
    member_events = members.select(
        spec.member_id, F.col(spec.time).alias("arrived_at")
    ).dropna()
    first_arrival_rule = MergeRule((spec.member_id,), ("arrived_at",), Replace.IF_LESS)
    stream = stream.withColumn(
        DEADLINE, epoch_micros(F.col(spec.time) + F.lit(spec.patience))
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_member = F.col("arrived_at").isNotNull()
        batch_arrivals = batch_df.where(is_member).groupBy(spec.member_id)
        batch_arrivals = batch_arrivals.agg(
            F.min("arrived_at").alias("arrived_at"), F.lit(batch_id).alias("batch")
        )
        upsert(arrivals, batch_arrivals, first_arrival_rule, unique=True)
        all_arrivals = arrivals.read()
        watermark = F.lit(all_arrivals.agg(F.max(_arrival_micros())).first()[0]).cast(
            "bigint"
        )

        new_rows = batch_df.where(~is_member).select(*stream.columns)
        new_rows = join_lookup(
            new_rows, all_arrivals, [spec.member_id], ["arrived_at"], origin=new_rows
        )
        batch_outcomes = _with_outcome(new_rows, watermark, spec)
        with create_scratch_folder(outcomes.path.spark) as scratch:
            if outcomes.exists():
                changed_arrivals = all_arrivals.where(F.col("batch") == batch_id)
                changed_arrivals, metrics = stage_with_metrics(
                    changed_arrivals, scratch, earliest=F.min(_arrival_micros())
                )
                updates = _get_updated_outcomes(
                    outcomes.read(),
                    changed_arrivals,
                    metrics["earliest"],
                    watermark,
                    spec,
                )
                batch_outcomes = batch_outcomes.unionByName(updates)
            upsert(
                outcomes,
                batch_outcomes.distinct(),
                _outcome_merge_rule(spec),
                unique=True,
            )

    events = stream.unionByName(member_events, allowMissingColumns=True)
    run_available_now_into(events, outcomes, apply_batch)


def expire_waiting(outcomes: MergeTable, spec: WaitSpec) -> None:
    """Mark all waiting rows as expired. Call once the streams have ended."""
    waiting = outcomes.read().where(F.col("outcome") == WAITING)
    upsert(
        outcomes,
        waiting.withColumn("outcome", F.lit(EXPIRED)),
        _outcome_merge_rule(spec),
        unique=True,
    )


def _outcome_merge_rule(spec: WaitSpec) -> MergeRule:
    return MergeRule((spec.row_id,), _OUTCOME_COLUMNS, Replace.IF_DIFFERENT)


def _get_updated_outcomes(
    outcomes: DataFrame,
    changed_arrivals: DataFrame,
    earliest_micros: int | None,
    watermark: Column,
    spec: WaitSpec,
) -> DataFrame:
    """Return the stored rows whose outcome changes due to the watermark or ``changed_arrivals``."""
    is_waiting = F.col("outcome") == WAITING
    outcome_struct = F.struct(*_OUTCOME_COLUMNS)
    may_change = (F.col("outcome") != READY) & (
        F.col(DEADLINE) >= F.lit(earliest_micros).cast("bigint")
    )
    candidates = (
        outcomes.where(is_waiting | may_change)
        .withColumn("_before", outcome_struct)
        .drop(*_OUTCOME_COLUMNS)
    )
    affected = join_lookup(
        candidates,
        changed_arrivals,
        [spec.member_id],
        ["arrived_at"],
        origin=candidates,
    )
    affected = affected.where(
        (F.col("_before.outcome") == WAITING) | F.isnotnull("arrived_at")
    )
    return (
        _with_outcome(affected, watermark, spec)
        .where(outcome_struct != F.col("_before"))
        .drop("_before")
    )


def _with_outcome(df: DataFrame, watermark: Column, spec: WaitSpec) -> DataFrame:
    """Add ``outcome`` and ``released_at``, and drop the member's ``arrived_at``."""
    event_time = F.col(spec.time)
    arrival_time = F.col("arrived_at")
    within_deadline = _arrival_micros() <= F.col(DEADLINE)
    outcome = (
        F.when(arrival_time <= event_time, READY)
        .when(within_deadline, WAITED)
        .when(arrival_time.isNotNull() | (watermark > F.col(DEADLINE)), EXPIRED)
        .otherwise(WAITING)
    )
    released_at = F.when(within_deadline, F.greatest(event_time, arrival_time))
    return df.withColumns({"outcome": outcome, "released_at": released_at}).drop(
        "arrived_at"
    )


def _arrival_micros() -> Column:
    return epoch_micros(F.col("arrived_at"))
