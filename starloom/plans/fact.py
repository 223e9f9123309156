"""Load gold fact tables from silver: the latest row per key, with dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.columns import INGESTED_AT_SILVER
from starloom.functions.names import named
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import LookupSpec, join_lookups
from starloom.operators.merge_rule import MergeRule
from starloom.operators.upsert import MergeResult, upsert
from starloom.operators.watermark import (
    INITIAL_WATERMARK,
    filter_after_watermark,
    get_resume_point,
)
from starloom.plans.dimension import DimensionSpec
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import MergeTable
from starloom.streaming.runner import run_available_now_into

# Dimension DataFrames keyed by dimension name.
Dimensions = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Link:
    """A foreign key relationship from a fact table to a dimension.

    Attributes:
        ids: Fact columns holding the natural key, if named differently from the dimension's.
        role: Fact column for the surrogate key, if named differently from the dimension's.
            A role-playing dimension can be linked once per role.
        infer_members: Whether the lakehouse first inserts placeholders for members referenced by
            new facts but missing from the dimension. Otherwise those facts get a null key.
    """

    dimension: DimensionSpec
    ids: tuple[str, ...] | None = None
    role: str | None = None
    infer_members: bool = False

    @property
    def on(self) -> dict[str, str]:
        return dict(
            zip(self.ids or self.dimension.keys, self.dimension.keys, strict=True)
        )

    @property
    def key(self) -> str:
        return self.role or self.dimension.surrogate_key

    def lookup(self, dimensions: Dimensions, output_column: str) -> LookupSpec:
        """Build the lookup that adds the dimension's surrogate key as ``output_column``."""
        lookup_columns = {output_column: self.dimension.surrogate_key}
        return LookupSpec(dimensions[self.dimension.name], self.on, lookup_columns)


@dataclass(frozen=True)
class FactSpec:
    """Configuration for a fact table.

    Attributes:
        name: Table name in the gold layer, or ``schema.table`` in the session catalog.
        source: Silver source table, or any ``schema.table`` in the catalog.
        keys: Merge key columns. A key containing a null never matches a target row.
        columns: Source columns to keep, including the keys and the timestamp column.
        links: Dimension relationships used to look up surrogate keys.
        stamp: Timestamp column recording when a source row changed.
        tie_break: Columns used to order source rows with the same key and timestamp.
    """

    name: str
    source: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    links: tuple[Link, ...] = ()
    stamp: str = INGESTED_AT_SILVER
    tie_break: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        required_columns = [
            *self.keys,
            self.stamp,
            *[name for link in self.links for name in link.on],
        ]
        missing_columns = sorted(set(required_columns).difference(self.columns))
        if missing_columns:
            raise ValueError(
                f"the columns of {self.name} must include {', '.join(missing_columns)}"
            )


def fact_rows(
    source_df: DataFrame, dimensions: Dimensions, spec: FactSpec
) -> DataFrame:
    """Return one fact row per source row, with a surrogate key per link (null if unmatched)."""
    return _with_surrogate_keys(source_df, dimensions, spec, origin=source_df)


def with_dimension_attributes(
    facts_df: DataFrame,
    dimensions: Dimensions,
    spec: FactSpec,
    attributes: Collection[str],
) -> DataFrame:
    """Add the given dimension attributes, null unless both surrogate and natural keys match."""
    lookups = []
    for link in spec.links:
        dimension_df = dimensions[link.dimension.name]
        lookup_columns = [name for name in attributes if name in dimension_df.columns]
        if lookup_columns:
            join_keys = {link.key: link.dimension.surrogate_key, **link.on}
            lookups.append(LookupSpec(dimension_df, join_keys, lookup_columns))
    return join_lookups(
        facts_df,
        lookups,
        origin=facts_df,
        scratch=create_scratch_folder(facts_df.sparkSession),
    )


def pending_rows(
    source_df: DataFrame,
    target: MergeTable,
    spec: FactSpec,
    since: datetime | None = None,
) -> DataFrame:
    """Return source rows newer than ``since``, which defaults to the target's watermark."""
    if since is None and target.exists():
        since = get_resume_point(target.read(), spec.stamp).watermark
    return filter_after_watermark(source_df, since or INITIAL_WATERMARK, spec.stamp)


def merge_facts(
    changes_df: DataFrame, dimensions: Dimensions, target: MergeTable, spec: FactSpec
) -> MergeResult:
    """Upsert the latest change per key.

    Changes are compared with target rows by timestamp, then by any tie-break columns stored in
    the table.
    """
    order_columns = (spec.stamp, *spec.tie_break)
    projected_df = changes_df.select(
        *map(named, dict.fromkeys([*spec.columns, *order_columns]))
    )
    rule = MergeRule(
        spec.keys, tuple(name for name in order_columns if name in spec.columns)
    )
    with create_scratch_folder(target.path.spark) as scratch:
        facts_df = _with_surrogate_keys(
            get_latest_records(projected_df, spec.keys, order_columns),
            dimensions,
            spec,
            changes_df,
            scratch,
        )
        return upsert(target, facts_df, rule, unique=True)


def load_fact(
    source_df: DataFrame,
    dimensions: Dimensions,
    target: MergeTable,
    spec: FactSpec,
    since: datetime | None = None,
) -> MergeResult:
    """Create the fact table or upsert source rows newer than its watermark.

    If provided, ``since`` overrides the watermark.
    """
    return merge_facts(
        pending_rows(source_df, target, spec, since), dimensions, target, spec
    )


def stream_into_fact(
    changes_df: DataFrame, dimensions: Dimensions, target: MergeTable, spec: FactSpec
) -> None:
    """Upsert each new micro-batch. No watermark is applied, so late-arriving data is included."""
    target.create(fact_rows(changes_df, dimensions, spec).schema)
    run_available_now_into(
        changes_df,
        target,
        lambda batch_df, _: merge_facts(batch_df, dimensions, target, spec),
    )


def _with_surrogate_keys(
    df: DataFrame,
    dimensions: Dimensions,
    spec: FactSpec,
    origin: DataFrame,
    scratch: StoragePath | None = None,
) -> DataFrame:
    lookups = [link.lookup(dimensions, link.key) for link in spec.links]
    return join_lookups(df.select(*map(named, spec.columns)), lookups, origin, scratch)
