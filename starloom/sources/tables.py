"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write.

Spark writes rows to a new folder, and a single rename makes them visible. Files from earlier runs
are never deleted or overwritten. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.sources.catalog import build_table_query, refresh_views
from starloom.sources.paths import ManagedFolder, StoragePath
from starloom.sources.scratch import COMPRESSION

# With the default maxFileAge, a file stream silently skips files a week older than the newest one.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but not yet committed to a table."""

    folder: ManagedFolder
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, parent: StoragePath) -> StagedWrite:
        folder = ManagedFolder(parent, "rows")
        df.write.parquet(str(folder), compression=COMPRESSION)
        return cls(folder, df.schema)

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.pattern)

    def discard(self) -> None:
        self.folder.remove()


class AppendTable:
    """An append-only table with one folder per batch. It can be read as a stream."""

    def __init__(self, path: StoragePath) -> None:
        self.path = path
        self.checkpoint = path / "_checkpoint"
        self._drafts = path / "_drafts"
        self._schema_file = path / "_schema.json"

    def exists(self) -> bool:
        return self._schema_file.exists()

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._schema_file.read_json())

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return len(self.path.names())

    def create(self, schema: StructType) -> None:
        """Create an empty table, or validate the schema if the table already exists."""
        if self.exists():
            _require_same_columns(self.schema(), schema, self.path)
        else:
            self._schema_file.create_json(schema.jsonValue())

    def has_batch(self, batch: int) -> bool:
        return self._folder_of(batch).exists()

    def append(self, df: DataFrame, batch: int) -> bool:
        """Append a batch unless its ID is already committed. Return whether it was appended."""
        if self.has_batch(batch):
            return False
        self.publish(self.draft(df), batch)
        return True

    def draft(self, df: DataFrame) -> StagedWrite:
        return StagedWrite.write(df, self._drafts)

    def publish(self, staged: StagedWrite, batch: int) -> None:
        self.create(staged.schema)
        staged.folder.rename_to(self._folder_of(batch))
        refresh_views(self.path, self.as_sql)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later batches do not affect the result."""
        reader = self.path.spark.read.schema(self.schema())
        return reader.parquet(self.path.pattern, recursiveFileLookup=True)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        folders = [self._folder_of(batch_id).pattern for batch_id in batch_ids]
        return self.path.spark.read.schema(self.schema()).parquet(*folders)

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream. Without a limit, one micro-batch reads all pending data."""
        reader = self.path.spark.readStream.schema(self.schema()).options(
            **FILE_STREAM_OPTIONS
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.path.pattern)

    def as_sql(self) -> str:
        """Return SQL that reads the table, including future batches, without this library."""
        return build_table_query(
            self.path, ["batch-*"] if self.version() else [], self.schema()
        )

    def unused_files(self) -> list[str]:
        """List files of interrupted runs for the retention job. Call while no load is running."""
        staging_dir = self._drafts
        return [
            str(staging_dir / file)
            for name in staging_dir.names()
            for file in _list_part_files(staging_dir, name)
        ]

    def _folder_of(self, batch: int) -> StoragePath:
        return self.path / f"batch-{batch:010d}"


@dataclass(frozen=True)
class TableManifest:
    """The schema and data files of one version of a ``MergeTable``.

    ``parts`` lists whole folders, plus the remaining files of partially superseded folders.
    """

    path: StoragePath
    version: int
    schema: StructType
    parts: tuple[str, ...]
    note: str | None

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only those in the given files."""
        paths = [
            (self.path / part).pattern
            for part in (self.parts if files is None else files)
        ]
        return self.path.spark.read.schema(self.schema).parquet(*paths)

    def files(self) -> list[str]:
        return [
            file for part in self.parts for file in _list_part_files(self.path, part)
        ]

    def parts_without(self, files: Collection[str]) -> list[str]:
        affected_folders = {file.partition("/")[0] for file in files}.intersection(
            self.parts
        )
        expanded_files = [
            file
            for folder in affected_folders
            for file in _list_part_files(self.path, folder)
        ]
        return sorted(
            {*self.parts, *expanded_files}.difference(affected_folders, files)
        )


class MergeTable:
    """A copy-on-write table: Parquet folders plus a manifest that lists the active ones.

    A commit writes new files and then the next manifest, so only the affected files are rewritten.
    """

    def __init__(self, path: StoragePath) -> None:
        self.path = path
        self.checkpoint = path / "_checkpoint"
        self._lists = path / "_contents"
        self._own_drafts: list[StagedWrite] = []

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        manifest_names = self._lists.names()
        return int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0

    def contents(self) -> TableManifest:
        version = self.version()
        if version == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        manifest_json = self._list_file(version).read_json()
        schema = StructType.fromJson(manifest_json["schema"])
        return TableManifest(
            self.path,
            version,
            schema,
            tuple(manifest_json["parts"]),
            manifest_json["note"],
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self.contents().read()

    def as_sql(self) -> str:
        """Return SQL that reads the current snapshot without this library."""
        manifest = self.contents()
        return build_table_query(self.path, manifest.parts, manifest.schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table, or validate the schema if the table already exists."""
        if self.exists():
            _require_same_columns(self.contents().schema, schema, self.path)
        else:
            self._write_list(1, schema, [])

    def draft(self, df: DataFrame) -> StagedWrite:
        self._own_drafts.append(StagedWrite.write(df, self.path))
        return self._own_drafts[-1]

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        """Replace the table's contents with ``df``, creating the table if needed."""
        version = self.version()
        self._write_list(version + 1, df.schema, [self.draft(df).folder.name], note)

    def swap(
        self,
        base: TableManifest,
        old_files: Collection[str],
        *staged_writes: StagedWrite,
    ) -> None:
        """Replace ``old_files`` with staged writes. Fails if the table has changed since ``base``.

        Staged writes may have extra columns; the table schema does not change.
        """
        for staged in staged_writes:
            _require_columns(base.schema, staged.schema, self.path)
        parts = base.parts_without(old_files) + [
            staged.folder.name for staged in staged_writes
        ]
        self._write_list(base.version + 1, base.schema, parts, base.note)

    def unused_files(self) -> list[str]:
        """List files left by earlier versions and interrupted runs, for the retention job.

        Call while no load is running, or its uncommitted files will be reported as unused.
        """
        all_files = {
            file
            for folder in self.path.names()
            for file in _list_part_files(self.path, folder)
        }
        unused = all_files.difference(self.contents().files())
        return [str(self.path / file) for file in sorted(unused)]

    def discard_superseded(self) -> None:
        """Delete folders written by this instance that the current manifest does not reference."""
        active_folders = {part.partition("/")[0] for part in self.contents().parts}
        for staged in self._own_drafts:
            if staged.folder.name not in active_folders:
                staged.discard()

    def _list_file(self, version: int) -> StoragePath:
        return self._lists / f"{version:010d}.json"

    def _write_list(
        self,
        version: int,
        schema: StructType,
        parts: list[str],
        note: str | None = None,
    ) -> None:
        manifest_json = {"schema": schema.jsonValue(), "parts": parts, "note": note}
        self._list_file(version).create_json(manifest_json)
        refresh_views(self.path, self.as_sql)


def _list_part_files(table_path: StoragePath, part: str) -> list[str]:
    return (
        [part]
        if "/" in part
        else [f"{part}/{name}" for name in (table_path / part).names()]
    )


def _require_columns(
    table_schema: StructType, input_schema: StructType, path: StoragePath
) -> None:
    if missing := _format_missing_columns(input_schema, table_schema):
        raise ValueError(f"rows for {path} lack the columns {missing}")


def _require_same_columns(
    table_schema: StructType, input_schema: StructType, path: StoragePath
) -> None:
    _require_columns(table_schema, input_schema, path)
    if extra := _format_missing_columns(table_schema, input_schema):
        raise ValueError(f"the table at {path} has no room for the columns {extra}")


def _format_missing_columns(schema: StructType, expected: StructType) -> str:
    present = {field.simpleString() for field in schema}
    return ", ".join(sorted({field.simpleString() for field in expected} - present))
