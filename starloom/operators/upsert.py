"""Conditional upsert: update matched rows that satisfy the merge rule and insert new keys.

The source is computed once and staged. A join using only the key and sequence columns then finds
the matches, and only files containing replaced rows are rewritten, without those rows. If every
source row is applied unchanged, the staged files are committed directly to the table. Rows are
range-partitioned by key, so changes to neighbouring keys touch few files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.latest import get_latest_records
from starloom.operators.matches import Matches, find_matches
from starloom.operators.merge_rule import MergeRule
from starloom.operators.ranges import (
    repartition_by_key_range,
    key_bounds,
    within_key_bounds,
)
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import TableManifest, StagedWrite, MergeTable


@dataclass(frozen=True)
class MergeResult:
    """Counts of source keys by merge outcome. Truthy if any rows were inserted or updated."""

    inserted: int = 0
    updated: int = 0
    ignored: int = 0

    def __bool__(self) -> bool:
        return self.inserted + self.updated > 0


def upsert(
    table: MergeTable,
    source_df: DataFrame,
    rule: MergeRule,
    *,
    unique: bool = False,
    on_insert: Callable[[DataFrame], DataFrame] | None = None,
    on_matches: Callable[[Matches], None] | None = None,
) -> MergeResult:
    """Merge source rows into a table, creating it if needed. Existing duplicate keys are kept.

    Args:
        unique: Whether the caller guarantees one source row per key, which avoids a shuffle.
            Otherwise the source is deduplicated to the latest row per key by the rule's sequence.
        on_insert: Transforms rows before they are inserted, for example to assign surrogate keys.
        on_matches: Called with the matches before changes are applied to an existing table.
    """
    manifest = table.contents() if table.exists() else None
    if manifest is not None:
        source_df = cast_to_target_schema(source_df, manifest)
    if not unique:
        source_df = get_latest_records(source_df, rule.keys, rule.sequence)
    is_passthrough = on_insert is None and not rule.on_update
    if manifest is None or not (manifest.parts or on_matches):
        insert_df = source_df if on_insert is None else on_insert(source_df)
        return insert(table, repartition_by_key_range(insert_df, rule.keys))

    observation = Observation()
    first_key = rule.keys[0]
    bounds = [bound.alias(name) for name, bound in key_bounds(first_key).items()]
    source_df = (
        repartition_by_key_range(source_df, rule.keys) if is_passthrough else source_df
    )
    staged_source = table.draft(
        source_df.observe(observation, F.count("*").alias("keys"), *bounds)
    )
    key_count = observation.get["keys"]
    if key_count == 0:
        staged_source.discard()
        return MergeResult()

    with create_scratch_folder(table.path.spark) as scratch:
        candidate_filter = within_key_bounds(
            first_key, observation.get, or_null=rule.nulls_match
        )
        matches = find_matches(
            manifest, staged_source.read(), rule, candidate_filter, scratch
        )
        if on_matches is not None and matches.ignored < key_count:
            on_matches(matches)
        insert_count = key_count - matches.updated - matches.ignored
        reuse_staged_source = is_passthrough and matches.ignored == 0
        staged_copies = 1 if reuse_staged_source else 0

        changed_dfs = []
        if matches.most_copies > staged_copies:
            changed_dfs.append(matches.updated_rows(less=staged_copies))
        if insert_count and not reuse_staged_source:
            new_df = matches.new_rows()
            changed_dfs.append(new_df if on_insert is None else on_insert(new_df))
        partitioned_dfs = (
            [repartition_by_key_range(union_parts(changed_dfs, manifest), rule.keys)]
            if changed_dfs
            else []
        )
        staged_writes = write_drafts(
            table, manifest, partitioned_dfs, matches.remaining_rows()
        )

    if reuse_staged_source:
        staged_writes.append(staged_source)
    else:
        staged_source.discard()
    if staged_writes:
        table.swap(manifest, matches.files, *staged_writes)
    return MergeResult(insert_count, matches.updated, matches.ignored)


def insert(table: MergeTable, df: DataFrame) -> MergeResult:
    """Append rows without checking for existing keys, creating the table if needed."""
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if table.exists():
        manifest = table.contents()
        staged_write = table.draft(df)
        if observation.get["rows"]:
            table.swap(manifest, [], staged_write)
        else:
            staged_write.discard()
    else:
        table.replace(df)
    return MergeResult(inserted=observation.get["rows"])


def cast_to_target_schema(source_df: DataFrame, manifest: TableManifest) -> DataFrame:
    """Cast source columns to the target table's data types."""
    source_types = dict(source_df.dtypes)
    casts = {
        field.name: named(field.name).cast(field.dataType)
        for field in manifest.schema
        if field.name in source_types
        and source_types[field.name] != field.dataType.simpleString()
    }
    return source_df.withColumns(casts) if casts else source_df


def write_drafts(
    table: MergeTable,
    manifest: TableManifest,
    changed_dfs: list[DataFrame],
    unchanged_dfs: list[DataFrame],
) -> list[StagedWrite]:
    """Stage the changed rows with the first unchanged DataFrame, then each other one separately."""
    write_groups = [
        [*changed_dfs, *unchanged_dfs[:1]],
        *[[df] for df in unchanged_dfs[1:]],
    ]
    return [table.draft(union_parts(dfs, manifest)) for dfs in write_groups if dfs]


def union_parts(dfs: list[DataFrame], manifest: TableManifest) -> DataFrame:
    """Union the DataFrames after selecting the table's columns in schema order."""
    columns = [named(name) for name in manifest.schema.names]
    return reduce(DataFrame.union, [df.select(*columns) for df in dfs])
