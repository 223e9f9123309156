"""Validation and maintenance for existing gold tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.functions.times import timestamp_literal
from starloom.operators.addresses import (
    can_mask,
    extract_file_checksum,
    find_files_by_checksum,
    row_address,
    exclude_rows_by_address,
)
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import join_lookup, join_lookups
from starloom.operators.ranges import repartition_by_key_range
from starloom.operators.watermark import get_resume_point
from starloom.plans.fact import Dimensions, FactSpec, Link
from starloom.sources.scratch import create_scratch_folder, stage_with_metrics
from starloom.sources.tables import TableManifest, MergeTable


def validate_surrogate_keys(
    fact_df: DataFrame, dim_df: DataFrame, link: Link
) -> DataFrame:
    """Validate each fact's surrogate key against one dimension and add a ``verdict`` column.

    A non-null key is ``ok``, ``wrong_member`` or ``dangling``. A null key is ``no_id``,
    ``unknown_id``, or ``repairable`` if its dimension member arrived late.
    """
    surrogate_key = link.dimension.surrogate_key
    joined_df = fact_df
    for output_col, on in {
        "_right_key": link.on,
        "_found_key": {link.key: surrogate_key},
    }.items():
        joined_df = join_lookup(
            joined_df, dim_df, on, {output_col: surrogate_key}, origin=fact_df
        )
    foreign_key = named(link.key)
    missing_natural_key = reduce(
        operator.or_, [named(name).isNull() for name in link.on]
    )
    key_status = (
        F.when(foreign_key == F.col("_right_key"), "ok")
        .when(F.col("_found_key").isNotNull(), "wrong_member")
        .when(foreign_key.isNotNull(), "dangling")
        .when(missing_natural_key, "no_id")
        .when(F.col("_right_key").isNotNull(), "repairable")
        .otherwise("unknown_id")
    )
    return joined_df.select(*map(named, fact_df.columns), key_status.alias("verdict"))


def compute_control_totals(
    fact_df: DataFrame, spec: FactSpec, measure: str, by: str | None = None
) -> DataFrame:
    """Count rows, distinct keys and fully keyed rows, and sum ``measure``, per ``by`` or day."""
    has_keys = [named(link.key).isNotNull() for link in spec.links]
    return fact_df.groupBy(by or F.to_date(spec.stamp).alias("stamp_day")).agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct(*spec.keys).alias("distinct_keys"),
        F.sum(measure).alias(f"total_{measure}"),
        F.count_if(reduce(operator.and_, has_keys, F.lit(True))).alias(
            "fully_keyed_rows"
        ),
    )


def repair_keys(
    target: MergeTable, dimensions: Dimensions, spec: FactSpec
) -> DataFrame:
    """Re-resolve every stored surrogate key without changing timestamps or the watermark.

    Regular loads never do this, as they skip unchanged facts. Only files with an incorrect key are
    rewritten. Returns the updated table, with the number of changed keys per row in
    ``repaired_keys``.
    """
    manifest = target.contents()
    fact_df = manifest.read()
    expected_cols = {link.key: f"_right_{link.key}" for link in spec.links}
    lookups = [link.lookup(dimensions, expected_cols[link.key]) for link in spec.links]
    mismatches = [
        (~named(col).eqNullSafe(named(key))).cast("int")
        for key, col in expected_cols.items()
    ]
    with create_scratch_folder(target.path.spark) as scratch:
        df = (
            join_lookups(
                fact_df.withColumn("_address", row_address()), lookups, fact_df, scratch
            )
            .withColumn("repaired_keys", sum(mismatches, F.lit(0)))
            .withColumns({key: named(col) for key, col in expected_cols.items()})
            .drop(*expected_cols.values())
        )
        if not manifest.parts or not can_mask(manifest, manifest.files()):
            return _overwrite_table(
                target,
                manifest,
                repartition_by_key_range(df.drop("_address"), spec.keys),
            )

        checksums = F.collect_set(extract_file_checksum("_address"))
        repaired_df, metrics = stage_with_metrics(
            df.where("repaired_keys > 0"), scratch, files=checksums
        )
        files = find_files_by_checksum(set(metrics["files"]), manifest)
        if not files:
            return fact_df.withColumn("repaired_keys", F.lit(0))
        draft = target.draft(
            repartition_by_key_range(repaired_df.drop("_address"), spec.keys)
        )
        copies = [
            target.draft(retained_df)
            for retained_df in exclude_rows_by_address(
                manifest, files, repaired_df, scratch
            )
        ]
    target.swap(manifest, files, draft, *copies)
    unchanged_df = manifest.read(
        [*manifest.parts_without(files), *[copy.folder.name for copy in copies]]
    )
    return unchanged_df.withColumn("repaired_keys", F.lit(0)).unionByName(draft.read())


def remove_duplicates(target: MergeTable, spec: FactSpec) -> DataFrame:
    """Deduplicate by key, keeping the latest row and breaking ties on the other columns in order.

    Returns the updated table, with the number of duplicates dropped per key in ``removed_rows``.
    """
    manifest = target.contents()
    deduped_df = get_latest_records(
        manifest.read(), spec.keys, [spec.stamp], removed_rows=F.count("*") - 1
    )
    return _overwrite_table(
        target, manifest, repartition_by_key_range(deduped_df, spec.keys)
    )


def compact(
    target: MergeTable, cluster_by: Sequence[str], files: int | None = None
) -> None:
    """Rewrite a table into evenly sized files, range-partitioned on ``cluster_by``.

    Clustering by time keeps old rows in files that later upserts do not need to rewrite. If
    ``files`` is omitted, Spark chooses the number of files.
    """
    manifest = target.contents()
    # Salt by original row position to spread skewed values across several partitions. Sixteen
    # adjacent rows share a salt so that it compresses well in the shuffle.
    salt = F.hash("_metadata.file_name", F.shiftright("_metadata.row_index", 4))
    df = manifest.read().withColumn("_place", salt)
    range_cols = [*map(named, cluster_by), "_place"]
    partitioned_df = (
        df.repartitionByRange(files, *range_cols)
        if files
        else df.repartitionByRange(*range_cols)
    )
    _overwrite_table(
        target,
        manifest,
        partitioned_df.drop("_place").sortWithinPartitions(*map(named, cluster_by)),
    )


def preview_merge(
    source_df: DataFrame, target_df: DataFrame, spec: FactSpec
) -> DataFrame:
    """Dry-run a merge of the entire source and return the action for each key.

    ``behind_watermark`` flags the inserts and updates that only a backfill would pick up.
    """
    null_ts = F.lit(None).cast(target_df.schema[spec.stamp].dataType)
    ts = F.col(spec.stamp)
    incoming_df = source_df.select(
        *spec.keys, ts.alias("offered"), null_ts.alias("held")
    )
    existing_df = target_df.select(
        *spec.keys, null_ts.alias("offered"), ts.alias("held")
    )
    per_key_df = (
        incoming_df.unionByName(existing_df)
        .groupBy(*spec.keys)
        .agg(
            F.max("offered").alias("source_stamp"),
            F.min("held").alias("stored_stamp"),
            F.count("held").alias("stored_rows"),
        )
    )
    source_ts = F.col("source_stamp")
    action = (
        F.when(F.col("stored_rows") == 0, "insert")
        .when(source_ts.isNull(), "keep")
        .when(source_ts > F.col("stored_stamp"), "update")
        .otherwise("skip")
    )
    resume_point = get_resume_point(target_df, spec.stamp)
    behind_watermark = (
        source_ts <= timestamp_literal(resume_point.watermark)
        if resume_point.rows
        else F.lit(False)
    )
    return per_key_df.select(
        *spec.keys,
        action.alias("merge_action"),
        "source_stamp",
        "stored_stamp",
        "stored_rows",
        (action.isin("insert", "update") & behind_watermark).alias("behind_watermark"),
    )


def _overwrite_table(
    target: MergeTable, manifest: TableManifest, df: DataFrame
) -> DataFrame:
    """Overwrite the table and return the written rows, including columns outside its schema."""
    draft = target.draft(df)
    target.swap(manifest, manifest.files(), draft)
    return draft.read()
