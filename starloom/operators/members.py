"""Upsert dimension members into a table with stable surrogate keys.

A single left join separates existing members from new ones. The result is staged once,
range-partitioned by natural key with new members first, and is used both to assign surrogate keys
and to write the table's new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.addresses import (
    extract_file_checksum,
    find_files_by_checksum,
    row_address,
)
from starloom.operators.keys import (
    range_dense_key,
    range_number,
    stage_ranges,
    with_dense_keys,
)
from starloom.operators.lookup import join_lookup
from starloom.operators.matches import get_retained_rows
from starloom.operators.merge_rule import MergeRule
from starloom.operators.ranges import key_bounds, within_key_bounds
from starloom.operators.skew import fits_broadcast
from starloom.operators.upsert import (
    MergeResult,
    cast_to_target_schema,
    insert,
    write_drafts,
)
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder, stage_with_metrics
from starloom.sources.tables import TableManifest, MergeTable


def upsert_members(
    table: MergeTable,
    members: DataFrame,
    rule: MergeRule,
    key_col: str,
    max_key: int,
    preserved_cols: Sequence[str],
) -> MergeResult:
    """Upsert one row per member, assigning new members surrogate keys from ``max_key + 1``.

    Updated members keep their stored values for ``key_col`` and ``preserved_cols``.
    """
    base = table.contents() if table.exists() else None
    if base is not None:
        members = cast_to_target_schema(members, base)
    with create_scratch_folder(table.path.spark) as scratch:
        if base is None or not base.parts:
            return insert(
                table, with_dense_keys(members, rule.keys, key_col, max_key, scratch)
            )

        sort_cols = [named(name) for name in rule.keys]
        is_new = F.col("_is_new")
        classified = _classify_members(
            members, base, rule, [key_col, *preserved_cols], scratch
        ).repartitionByRange(*sort_cols)
        classified = stage_ranges(
            classified.sortWithinPartitions(~is_new, *sort_cols), scratch
        )
        is_updated = F.isnotnull("_address")
        actions = {
            "inserted": is_new,
            "updated": is_updated,
            "ignored": ~is_new & ~is_updated,
        }
        counts = [
            F.count_if(condition).alias(action) for action, condition in actions.items()
        ]
        stats = classified.groupBy(range_number().alias("number"))
        stats = stats.agg(
            *counts, F.collect_set(extract_file_checksum("_address")).alias("files")
        ).collect()
        result = MergeResult(
            **{action: sum(row[action] for row in stats) for action in actions}
        )
        if not result:
            return result

        on_insert = {
            key_col: range_dense_key(
                {row.number: row.inserted for row in stats}, max_key
            )
        }
        preserved_values = {
            name: F.when(is_new, on_insert.get(name, named(name))).otherwise(
                named(name, "_stored")
            )
            for name in (key_col, *preserved_cols)
        }
        changed = classified.where(is_new | is_updated).withColumns(preserved_values)
        files = find_files_by_checksum(
            {checksum for row in stats for checksum in row.files}, base
        )
        retained = get_retained_rows(
            base, files, classified.where(is_updated), rule, scratch
        )
        table.swap(base, files, *write_drafts(table, base, [changed], retained))
    return result


def _classify_members(
    members: DataFrame,
    base: TableManifest,
    rule: MergeRule,
    preserved_cols: Sequence[str],
    scratch: StoragePath,
) -> DataFrame:
    """Add ``_is_new``, the ``_stored`` values to preserve, and the replaced row's ``_address``."""
    required_cols = dict.fromkeys([*rule.keys, *rule.sequence, *preserved_cols])
    stored = base.read().select(
        *map(named, required_cols), row_address().alias("_address")
    )
    if not fits_broadcast(stored):
        # Stage the members first so that a large table shuffles only the rows they could match.
        members, bounds = stage_with_metrics(
            members, scratch, **key_bounds(rule.keys[0])
        )
        stored = stored.where(within_key_bounds(rule.keys[0], bounds))
        if fits_broadcast(members.select(*map(named, rule.keys))):
            stored = join_lookup(stored, members, rule.keys, [], how="inner")
    joined = members.alias("source").join(
        stored.alias("stored"), rule.matches(), "left"
    )
    return joined.select(
        "source.*",
        F.isnull("_address").alias("_is_new"),
        F.struct(*[named(name, "stored") for name in preserved_cols]).alias("_stored"),
        F.when(rule.replaces(), F.col("_address")).alias("_address"),
    )
