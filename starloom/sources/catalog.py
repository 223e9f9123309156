"""Register tables in the session catalog so consumers can query them by name.

Each name is a view over the table's current files. The name is stored with the table, so any job
that later modifies the table also refreshes the view.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.functions.names import quoted
from starloom.sources.paths import StoragePath

_NAMES_DIR = "_names"


def is_catalog_name(name: str) -> bool:
    """Return whether the name is a catalog ``schema.table`` rather than a model-local table."""
    return "." in name


def identifier(name: str) -> str:
    """Quote each part of a qualified name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def ensure_table_location(spark: SparkSession, name: str) -> StoragePath:
    """Return the path of ``schema.table`` in its schema location, creating the schema if needed."""
    schema, _, table = name.rpartition(".")
    _create_schema(spark, schema)
    location = spark.catalog.getDatabase(identifier(schema)).locationUri
    return StoragePath(spark, location) / table.lower()


def get_registered_names(path: StoragePath) -> list[str]:
    return [
        (path / _NAMES_DIR / file).read_json() for file in (path / _NAMES_DIR).names()
    ]


def register_name(path: StoragePath, name: str) -> None:
    file = path / _NAMES_DIR / f"{sha256(name.encode()).hexdigest()}.json"
    if not file.exists():
        file.create_json(name)


def refresh_views(table_path: StoragePath, build_query: Callable[[], str]) -> None:
    """Recreate each registered view of the table over its current files."""
    for name in get_registered_names(table_path):
        _create_schema(table_path.spark, name.rpartition(".")[0])
        table_path.spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(name)} AS {build_query()}"
        )


def build_table_query(
    table_path: StoragePath, parts: Collection[str], schema: StructType
) -> str:
    """Build a SQL query that reads the given files and directories of a table."""
    if not parts:
        return (
            f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema.toNullable().toDDL()}>>))"
        )
    path_glob = table_path.absolute().pattern + "/{" + ",".join(parts) + "}"
    return f"SELECT {', '.join(map(quoted, schema.names))} FROM parquet.{quoted(path_glob)}"


def _create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)}")
