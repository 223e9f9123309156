"""Ingest landing files into bronze, loading each line exactly once with values as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.columns import (
    BRONZE_ONLY_COLUMNS,
    LANDED_AT,
    LINE_ID,
    LINEAGE_COLUMNS,
    LOAD_RUN,
    RESCUED_DATA,
    SOURCE_FILE,
)
from starloom.functions.csv_fields import parse_header
from starloom.functions.names import named
from starloom.operators.records import FrozenSchema, parse_records, with_header_layout
from starloom.sources import landing
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import AppendTable
from starloom.streaming.runner import run_available_now_into

_FROZEN_SCHEMA_FILE = "_frozen_schema.json"
_METADATA_COLUMN_TYPES = {
    LINE_ID: "long",
    SOURCE_FILE: "string",
    LANDED_AT: "timestamp_ntz",
    LOAD_RUN: "integer",
}
_FILE_AUDIT_SCHEMA = (
    "source_file string, source_name string, load_run int, filled int, rescued boolean"
)


@dataclass(frozen=True)
class SourceSpec:
    """Configuration for a CSV source.

    Attributes:
        columns: Header names to load. If None, they are inferred from all files in the first run
            that finds any. In both cases they are stored with the table and never change.
        landed_at: SQL expression for a file's arrival time. It can reference ``file`` (the URI)
            and ``modified_at``.
        max_batch_files: Maximum files per micro-batch, which limits the work lost on interruption.
            If None, all pending files form one batch. This does not affect the loaded values.
    """

    name: str
    columns: tuple[str, ...] | None = None
    landed_at: str = "modified_at"
    max_batch_files: int | None = 100_000


def ingest(
    landing_path: StoragePath,
    bronze: AppendTable,
    spec: SourceSpec,
    run: int | None = None,
) -> None:
    """Append all files not loaded by an earlier run, then stop. Lines are not shuffled.

    Each row gets a ``line_id`` that increases in load order, its ``source_file``, that file's
    ``landed_at``, ``rescued_data``, and the caller's run number as ``load_run``.
    """
    landing_path.make_folder()
    if spec.columns is not None:
        _freeze_schema(bronze, spec.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not bronze.has_batch(batch_id):
            _load_batch(
                landing.with_row_index(batch_df),
                batch_id,
                landing_path,
                bronze,
                spec,
                run,
            )

    run_available_now_into(
        landing.read_line_stream(landing_path, spec.max_batch_files),
        bronze,
        process_batch,
    )


def freeze_schema_from_headers(
    bronze: AppendTable, headers_df: DataFrame
) -> FrozenSchema | None:
    """Freeze the schema using all header names, unless it is frozen or there are no headers.

    ``headers_df`` holds each ``file`` and its ``header_text``. Returns the frozen schema, if any.
    """
    if read_frozen_schema(bronze) is None and (
        header_names := _collect_header_names(headers_df)
    ):
        _freeze_schema(bronze, [name for name in header_names if name])
    return read_frozen_schema(bronze)


def read_frozen_schema(bronze: AppendTable) -> FrozenSchema | None:
    """Return the table's header-to-column mapping, or None if the schema is not frozen yet."""
    schema_path = bronze.path / _FROZEN_SCHEMA_FILE
    return schema_path.read_json() if schema_path.exists() else None


def audit_loaded_files(
    spark: SparkSession, tables: Mapping[str, AppendTable]
) -> DataFrame:
    """Count rows, non-null values and rows with rescued data per file, source and load run."""
    audit_df = spark.createDataFrame([], _FILE_AUDIT_SCHEMA).where(F.lit(False))
    for source_name, bronze in tables.items():
        if bronze.exists():
            data_columns = [named(name) for name in read_frozen_schema(bronze).values()]
            non_null_count = sum(
                (column.isNotNull().cast("int") for column in data_columns), F.lit(0)
            )
            columns = [
                SOURCE_FILE,
                F.lit(source_name),
                LOAD_RUN,
                non_null_count,
                F.isnotnull(RESCUED_DATA),
            ]
            audit_df = audit_df.union(bronze.read().select(*columns))
    return audit_df.groupBy(SOURCE_FILE, "source_name", LOAD_RUN).agg(
        F.count("*").alias("bronze_rows"),
        F.sum("filled").alias("filled_values"),
        F.count_if("rescued").alias("rescued_rows"),
    )


def _load_batch(
    lines_df: DataFrame,
    batch_id: int,
    landing_path: StoragePath,
    bronze: AppendTable,
    spec: SourceSpec,
    run: int | None,
) -> None:
    """Parse a micro-batch and append it to the bronze table.

    Block summaries are staged so Spark knows their size and broadcasts them only if they fit.
    """
    with create_scratch_folder(bronze.path.spark) as scratch:
        blocks_df, line_count = landing.summarise_blocks(lines_df, scratch)
        first_id = _reserve_line_ids(bronze, batch_id, line_count)
        if line_count == 0:
            return
        # Infer the schema from all pending files so the columns do not depend on batch size.
        schema = read_frozen_schema(bronze) or freeze_schema_from_headers(
            bronze, landing.read_headers(landing_path)
        )
        blocks_df = blocks_df.withColumn(
            LANDED_AT, F.expr(spec.landed_at).cast("timestamp_ntz")
        )
        records_df = lines_df.join(
            with_header_layout(blocks_df, schema), landing.BLOCK_KEYS
        )
        records_df = records_df.where(~F.col("row").eqNullSafe(F.col("header_row")))
        lineage_columns = [
            (F.col("row") + F.col("shift") + first_id).alias(LINE_ID),
            F.col("file").alias(SOURCE_FILE),
            LANDED_AT,
            F.lit(run).cast("int").alias(LOAD_RUN),
        ]
        bronze.append(parse_records(records_df, schema, keep=lineage_columns), batch_id)


def _reserve_line_ids(bronze: AppendTable, batch_id: int, line_count: int) -> int:
    """Reserve line IDs for a batch and return the first. A retried batch gets the same IDs."""
    current_path, previous_path = (
        bronze.path / f"_next_line_id/{i}.json" for i in (batch_id, batch_id - 1)
    )
    first_id = previous_path.read_json() if batch_id > 0 else 0
    if not current_path.exists():
        current_path.create_json(first_id + line_count)
    return first_id


def _freeze_schema(bronze: AppendTable, header_names: Iterable[str]) -> None:
    if read_frozen_schema(bronze) is None:
        (bronze.path / _FROZEN_SCHEMA_FILE).create_json(
            _deduplicate_column_names(header_names)
        )
    string_columns = dict.fromkeys(
        [*read_frozen_schema(bronze).values(), RESCUED_DATA], "string"
    )
    table_schema = StructType()
    for column, data_type in {**_METADATA_COLUMN_TYPES, **string_columns}.items():
        table_schema.add(column, data_type)
    bronze.create(table_schema)


def _collect_header_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct header names in order of first appearance."""
    exploded_names = F.posexplode(parse_header(F.col("header_text"))).alias(
        "position", "name"
    )
    first_seen_df = (
        headers_df.select("file", exploded_names)
        .groupBy("name")
        .agg(F.min(F.struct("file", "position")).alias("place"))
    )
    return [
        row.name for row in sorted(first_seen_df.collect(), key=lambda row: row.place)
    ]


def _deduplicate_column_names(header_names: Iterable[str]) -> dict[str, str]:
    """Map header names to unique column names, adding a numeric suffix on collision.

    Headers are case-sensitive, but Spark column names are not.
    """
    used_names = {*LINEAGE_COLUMNS, *BRONZE_ONLY_COLUMNS}
    column_mapping = {}
    for name in header_names:
        column, suffix = name, 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{name}_{suffix}"
        used_names.add(column.lower())
        column_mapping[name] = column
    return column_mapping
