"""Bronze to silver: cast, validate and timestamp rows, then append them or upsert them by key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.columns import (
    ARRIVAL_ORDER,
    BRONZE_ONLY_COLUMNS,
    FAILED_RULES,
    LANDED_AT,
    REJECTED_AT,
    INGESTED_AT_SILVER,
    INGESTED_MICROS,
)
from starloom.functions.times import timestamp_literal, utc_now
from starloom.operators import quality
from starloom.operators.casting import cast_columns
from starloom.operators.merge_rule import MergeRule
from starloom.operators.records import recover_rescued_fields
from starloom.operators.upsert import upsert
from starloom.operators.watermark import with_ingested_micros
from starloom.sources.tables import AppendTable, MergeTable
from starloom.streaming.runner import run_available_now_into

# Clock value that timestamps each row with its own landing time, making backfills reproducible.
AS_LANDED = "as landed"

# A fixed timestamp, AS_LANDED, or None for the current time.
SilverClock = datetime | Literal["as landed"] | None


@dataclass(frozen=True)
class SilverSpec:
    """A silver table definition. Rules are named SQL predicates checked after recovery and casting.

    Attributes:
        keys: Upsert keys. The table holds the latest row per key, or is append-only without keys.
        types: SQL types for the columns that should not remain strings.
        drop_unless: Rules that a row must pass to be loaded.
        fail_unless: Rules that all rows must pass. A batch that fails one raises
            ``RuleViolation`` before any of it is written, and blocks later batches until the
            update is rerun with a quarantine table.
        strict_types: Whether an unparseable value fails the update instead of becoming null.
        recovered: Maps each existing or new column to the rescued field used to fill its nulls.
        source: The name of the source bronze table, if it differs from ``name``.
        max_batch_bytes: Maximum bronze bytes that a lakehouse reads per batch. Defaults to all
            pending data, which is best for keyed tables because each batch rewrites files.
    """

    name: str
    keys: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    drop_unless: quality.Rules = field(default_factory=dict)
    fail_unless: quality.Rules = field(default_factory=dict)
    strict_types: bool = False
    recovered: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    max_batch_bytes: int | None = None

    @property
    def bronze(self) -> str:
        return self.source or self.name

    @property
    def rules(self) -> quality.Rules:
        return dict(**self.drop_unless, **self.fail_unless)

    @property
    def merge_rule(self) -> MergeRule:
        return MergeRule(
            self.keys, (INGESTED_AT_SILVER, *ARRIVAL_ORDER), nulls_match=True
        )


def with_ingestion_timestamp(df: DataFrame, clock: SilverClock = None) -> DataFrame:
    """Set ``ingested_at_silver``."""
    timestamp = (
        F.col(LANDED_AT)
        if clock == AS_LANDED
        else timestamp_literal(clock or utc_now())
    )
    return df.drop(INGESTED_MICROS).withColumn(INGESTED_AT_SILVER, timestamp)


def silver_rows(
    bronze: DataFrame, spec: SilverSpec, clock: SilverClock = None
) -> DataFrame:
    """Return the valid bronze rows, cast and timestamped. Supports batch and streaming input."""
    return _filter_and_timestamp(get_typed_rows(bronze, spec), spec, clock)


def get_typed_rows(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Recover rescued fields and cast columns to prepare all bronze rows for validation."""
    return cast_columns(
        recover_rescued_fields(bronze, spec.recovered), spec.types, spec.strict_types
    )


def get_rejected_rows(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Return the raw bronze rows that fail a rule after casting, with ``failed_rules``."""
    typed_df = get_typed_rows(bronze.withColumn("_as_sent", F.struct("*")), spec)
    return quality.rejected(typed_df, spec.rules).select("_as_sent.*", FAILED_RULES)


def append_to_silver(
    bronze: DataFrame,
    target: AppendTable,
    spec: SilverSpec,
    clock: SilverClock = None,
    set_aside: AppendTable | None = None,
) -> dict[str, int]:
    """Append new rows from a bronze stream and return the failure count per rule.

    If ``set_aside`` is given, invalid rows are quarantined there, raw and with their failed rules.
    """
    clock = clock or utc_now()
    failures = Counter(dict.fromkeys(spec.rules, 0))
    metrics_only = spec.drop_unless and not spec.fail_unless and set_aside is None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if metrics_only and not target.has_batch(batch_id):
            # The counts are only used for reporting, so collect them during the write.
            observation = Observation()
            target.append(
                _build_silver_rows(batch_df, spec, clock, observation), batch_id
            )
            failures.update(observation.get)
        else:
            failures.update(_validate_batch(batch_df, batch_id, spec, clock, set_aside))
            target.append(_build_silver_rows(batch_df, spec, clock), batch_id)

    target.create(_build_silver_rows(bronze, spec, clock).schema)
    run_available_now_into(bronze, target, process_batch)
    return dict(failures)


def upsert_into_silver(
    bronze: DataFrame,
    target: MergeTable,
    spec: SilverSpec,
    clock: SilverClock = None,
    set_aside: AppendTable | None = None,
) -> dict[str, int]:
    """Upsert the latest row per key from a bronze stream and return the failure count per rule.

    If ``set_aside`` is given, invalid rows are quarantined there. Rows in the same update share a
    timestamp, so arrival order breaks ties.
    """
    clock = clock or utc_now()
    failures = Counter(dict.fromkeys(spec.rules, 0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        failures.update(_validate_batch(batch_df, batch_id, spec, clock, set_aside))
        upsert(target, _build_silver_rows(batch_df, spec, clock), spec.merge_rule)

    target.create(_build_silver_rows(bronze, spec, clock).schema)
    run_available_now_into(bronze, target, process_batch)
    return dict(failures)


def _build_silver_rows(
    bronze: DataFrame,
    spec: SilverSpec,
    clock: SilverClock,
    observation: Observation | None = None,
) -> DataFrame:
    typed_df = get_typed_rows(bronze, spec)
    if observation is not None:
        typed_df = typed_df.observe(
            observation, *quality.failure_count_exprs(spec.rules)
        )
    return with_ingested_micros(_filter_and_timestamp(typed_df, spec, clock))


def _filter_and_timestamp(
    df: DataFrame, spec: SilverSpec, clock: SilverClock
) -> DataFrame:
    return with_ingestion_timestamp(
        quality.filter_valid_rows(df, spec.rules).drop(*BRONZE_ONLY_COLUMNS), clock
    )


def _validate_batch(
    batch_df: DataFrame,
    batch_id: int,
    spec: SilverSpec,
    clock: SilverClock,
    set_aside: AppendTable | None,
) -> dict[str, int]:
    failures = quality.count_failures(get_typed_rows(batch_df, spec), spec.rules)
    if set_aside is None:
        quality.require_no_failures({rule: failures[rule] for rule in spec.fail_unless})
    elif any(failures.values()):
        rejected_df = with_ingestion_timestamp(get_rejected_rows(batch_df, spec), clock)
        set_aside.append(
            rejected_df.withColumnRenamed(INGESTED_AT_SILVER, REJECTED_AT), batch_id
        )
    return failures
