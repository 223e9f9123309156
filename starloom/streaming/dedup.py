"""Deduplicate a stream of records into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.addresses import file_checksum, find_files_by_checksum
from starloom.operators.merge_rule import MergeRule, Replace
from starloom.operators.ranges import (
    repartition_by_key_range,
    key_bounds,
    within_key_bounds,
)
from starloom.operators.upsert import insert
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder, stage_with_metrics
from starloom.sources.tables import TableManifest, MergeTable
from starloom.streaming.runner import run_available_now_into

RECORD_HASH = "record_hash"


def append_deduplicated(records: DataFrame, target: MergeTable) -> None:
    """Append each distinct record once, however late its duplicates arrive. Nulls compare equal.

    The target is the deduplication state, so nothing expires; existing files are never rewritten.
    Each record gets a ``record_hash`` and is range-partitioned by the first column, ideally an ID.
    """
    columns = records.columns
    records = records.withColumn(RECORD_HASH, F.xxhash64(*map(named, columns)))

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        manifest = target.contents()
        new_records = batch_df.distinct()
        with create_scratch_folder(target.path.spark) as scratch:
            if manifest.parts:
                new_records = _drop_existing_records(
                    new_records, manifest, columns, scratch
                )
            insert(
                target, repartition_by_key_range(new_records, [columns[0], RECORD_HASH])
            )

    target.create(records.schema)
    run_available_now_into(records, target, apply_batch)


def _drop_existing_records(
    batch_df: DataFrame,
    manifest: TableManifest,
    columns: list[str],
    scratch: StoragePath,
) -> DataFrame:
    """Drop records already in the table, fully reading only the files with a matching hash."""
    batch_df, bounds = stage_with_metrics(batch_df, scratch, **key_bounds(columns[0]))
    rows_in_range = manifest.read().where(
        within_key_bounds(columns[0], bounds, or_null=True)
    )
    hash_matches = rows_in_range.select(RECORD_HASH, file_checksum().alias("_file"))
    hash_matches = hash_matches.join(
        batch_df.select(RECORD_HASH), RECORD_HASH, "left_semi"
    )
    hash_matches, metrics = stage_with_metrics(
        hash_matches, scratch, files=F.collect_set("_file")
    )
    if not metrics["files"]:
        return batch_df
    candidates = manifest.read(find_files_by_checksum(set(metrics["files"]), manifest))
    candidates = candidates.join(hash_matches, RECORD_HASH, "left_semi")
    join_condition = MergeRule(
        tuple(columns), replace=Replace.NEVER, nulls_match=True
    ).matches()
    return batch_df.alias("source").join(
        candidates.alias("stored"), join_condition, "left_anti"
    )
