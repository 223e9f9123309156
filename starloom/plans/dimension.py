"""Load gold dimensions from silver (SCD Type 1): one row per member, with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.columns import CREATED_AT, LINEAGE_COLUMNS, INGESTED_AT_SILVER, UPDATED_AT
from starloom.functions.names import named
from starloom.functions.times import timestamp_literal, utc_now
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import join_lookup
from starloom.operators.members import upsert_members
from starloom.operators.merge_rule import MergeRule, Replace
from starloom.operators.ranges import repartition_by_key_range
from starloom.operators.upsert import MergeResult
from starloom.operators.watermark import (
    INITIAL_WATERMARK,
    ResumePoint,
    filter_after_watermark,
    get_resume_point,
)
from starloom.sources.tables import MergeTable


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for a dimension that keeps all source columns except lineage columns.

    Attributes:
        name: Table name in the gold layer, or ``schema.table`` in the session catalog.
        source: Silver source table, or any ``schema.table`` in the catalog.
        keys: Natural key columns. Source rows with a null in any of them are dropped.
        stamp: Timestamp column recording when a source row changed.
        tie_break: Columns used to order source rows with the same key and timestamp.
        created_at: Audit column holding the timestamp of the run that inserted a member.
        updated_at: Audit column holding the timestamp of the run that last wrote it. A source is
            rejected if its column names conflict with either audit column or the surrogate key.
    """

    name: str
    source: str
    keys: tuple[str, ...]
    surrogate_key: str
    stamp: str = INGESTED_AT_SILVER
    tie_break: tuple[str, ...] = ()
    created_at: str = CREATED_AT
    updated_at: str = UPDATED_AT

    @property
    def added_columns(self) -> tuple[str, ...]:
        return (self.surrogate_key, self.created_at, self.updated_at)


def get_changed_members(
    source_df: DataFrame, spec: DimensionSpec, since: datetime, unique: bool = False
) -> DataFrame:
    """Return the latest record for each member that changed after ``since``."""
    source_columns = {name.lower() for name in source_df.columns}
    if conflicts := [
        name for name in spec.added_columns if name.lower() in source_columns
    ]:
        raise ValueError(
            f"{spec.name} would overwrite its source's {', '.join(conflicts)};"
            " give its surrogate key and audit columns other names"
        )
    df = filter_after_watermark(source_df, since, spec.stamp).dropna(
        subset=list(spec.keys)
    )
    if not unique:
        df = get_latest_records(df, spec.keys, (spec.stamp, *spec.tie_break))
    return df.drop(
        *[name for name in LINEAGE_COLUMNS if name not in (*spec.keys, spec.stamp)]
    )


def load_dimension(
    source_df: DataFrame,
    target: MergeTable,
    spec: DimensionSpec,
    run_timestamp: datetime | None = None,
    since: datetime | None = None,
    unique: bool = False,
) -> MergeResult:
    """Create the dimension or upsert source changes into it.

    Existing members are updated from newer rows and keep their surrogate key and ``created_at``.
    New members get surrogate keys in natural key order, starting after the current maximum.

    Args:
        run_timestamp: Timestamp written to the audit columns. Defaults to the current time.
        since: Load rows that changed after this time, overriding the target's watermark.
        unique: Whether the caller guarantees one source row per member.
    """
    resume_point = ResumePoint()
    if target.exists():
        resume_point = get_resume_point(target.read(), spec.stamp, spec.surrogate_key)
    members_df = get_changed_members(
        source_df, spec, since or resume_point.watermark, unique
    )
    if target.exists() and (
        missing_columns := _find_missing_columns(members_df, target)
    ):
        raise ValueError(
            f"{spec.name} lacks its source's {', '.join(missing_columns)}; widen it first"
        )
    return _merge_dimension(
        members_df,
        target,
        spec,
        MergeRule(spec.keys, (spec.stamp,)),
        resume_point,
        run_timestamp,
    )


def widen_dimension(
    source_df: DataFrame,
    target: MergeTable,
    spec: DimensionSpec,
    run_timestamp: datetime | None = None,
) -> list[str]:
    """Add source columns that are missing from the dimension, and return their names.

    A member is backfilled from its latest source row only if it was loaded from that row.
    Otherwise its new columns stay null until its next load. ``updated_at`` is refreshed for members
    that receive a non-null value. Keys and change timestamps are preserved.
    """
    target_df = target.read()
    members_df = get_changed_members(source_df, spec, datetime.min)
    new_columns = _find_missing_columns(members_df, target)
    if new_columns:
        df = join_lookup(target_df, members_df, [*spec.keys, spec.stamp], new_columns)
        is_backfilled = F.array_contains(
            F.array(*[named(name).isNotNull() for name in new_columns]), True
        )
        updated_at = F.when(
            is_backfilled, timestamp_literal(run_timestamp or utc_now())
        ).otherwise(named(spec.updated_at))
        df = df.withColumn(spec.updated_at, updated_at)
        trailing_columns = [spec.stamp, spec.created_at, spec.updated_at]
        df = df.select(
            *map(named, [*df.drop(*trailing_columns).columns, *trailing_columns])
        )
        target.replace(repartition_by_key_range(df, spec.keys))
    return new_columns


def add_inferred_members(
    keys_df: DataFrame,
    target: MergeTable,
    spec: DimensionSpec,
    run_timestamp: datetime | None = None,
) -> DataFrame:
    """Insert and return placeholder members, with null attributes, for unknown natural keys.

    This lets facts get a permanent surrogate key immediately. Placeholders are timestamped with
    ``INITIAL_WATERMARK``, so the member's first real row overwrites them.
    """
    target_df = target.read()
    resume_point = get_resume_point(target_df, spec.stamp, spec.surrogate_key)
    populated_columns = (*spec.keys, *spec.added_columns)
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in target_df.dtypes
        if name not in populated_columns
    }
    members_df = keys_df.select(*spec.keys).dropna().distinct()
    members_df = members_df.withColumns(
        {**null_columns, spec.stamp: timestamp_literal(INITIAL_WATERMARK)}
    )
    _merge_dimension(
        members_df,
        target,
        spec,
        MergeRule(spec.keys, replace=Replace.NEVER),
        resume_point,
        run_timestamp,
    )
    return target.read().where(F.col(spec.surrogate_key) > resume_point.highest_key)


def preview_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    spec: DimensionSpec,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Classify the members of the next load as new, changed or unchanged, without writing.

    ``changed_columns`` lists the ``compare_columns`` whose values differ from the target row.
    """
    members_df = get_changed_members(
        source_df, spec, get_resume_point(target_df, spec.stamp).watermark
    )
    before_df = target_df.withColumn("_before", F.struct(*compare_columns))
    joined_df = join_lookup(
        members_df,
        before_df,
        spec.keys,
        [spec.surrogate_key, spec.created_at, "_before"],
    )
    diff_exprs = [
        F.when(~named(name).eqNullSafe(named(name, "_before")), name)
        for name in compare_columns
    ]
    changed_columns = F.when(
        F.col("_before").isNotNull(), F.concat_ws(",", *diff_exprs)
    )
    change_type = (
        F.when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return joined_df.select(
        *spec.keys,
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        spec.surrogate_key,
        spec.created_at,
        spec.stamp,
    )


def _find_missing_columns(members_df: DataFrame, target: MergeTable) -> list[str]:
    target_columns = {name.lower() for name in target.contents().schema.names}
    return [name for name in members_df.columns if name.lower() not in target_columns]


def _merge_dimension(
    members_df: DataFrame,
    target: MergeTable,
    spec: DimensionSpec,
    rule: MergeRule,
    resume_point: ResumePoint,
    run_timestamp: datetime | None,
) -> MergeResult:
    now = timestamp_literal(run_timestamp or utc_now())
    audited_df = members_df.withColumns({spec.created_at: now, spec.updated_at: now})
    key_offset = max(resume_point.highest_key, 0)
    return upsert_members(
        target, audited_df, rule, spec.surrogate_key, key_offset, [spec.created_at]
    )
