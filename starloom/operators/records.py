"""Parse CSV lines against a frozen schema, capturing unexpected fields as rescued data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.columns import RESCUED_DATA
from starloom.functions.casts import is_blank
from starloom.functions.csv_fields import parse_header, split_fields
from starloom.functions.json_members import format_json_member, parse_json_object
from starloom.functions.names import named

# Maps header names to string columns. Headers match case-sensitively and in any order.
FrozenSchema = Mapping[str, str]


def with_header_layout(files: DataFrame, schema: FrozenSchema) -> DataFrame:
    """Resolve field positions once per ``header_text`` for use by ``parse_records``."""
    names = F.col("_names")
    positions = [(F.array_position(names, name) - 1).cast("int") for name in schema]
    layout = {
        "_width": F.size(names),
        "_positions": F.array(*positions),
        "_unfit": _rescued_header_fields(names, list(schema)),
    }
    return files.withColumn("_names", parse_header(F.col("header_text"))).withColumns(
        layout
    )


def parse_records(
    lines: DataFrame, schema: FrozenSchema, keep: Sequence[Column | str]
) -> DataFrame:
    """Parse each non-blank ``line_text`` into a record.

    ``lines`` must already be joined to their file's header layout. Empty and missing fields become
    null. Non-empty fields outside the schema go into the JSON object ``rescued_data``, keyed by
    header name, or by ``_c<position>`` if the name is missing or repeats an earlier one. The result
    starts with the ``keep`` columns.
    """
    field_count = F.size("_fields")
    extra_fields = F.transform(F.sequence("_width", field_count - 1), _unnamed_field)
    unmapped_fields = F.when(
        field_count > F.col("_width"), F.concat("_unfit", extra_fields)
    )
    json_members = F.transform(
        unmapped_fields.otherwise(F.col("_unfit")), _rescued_member
    )
    values = [
        F.nullif(F.get("_fields", F.col("_positions")[index]), F.lit("")).alias(column)
        for index, column in enumerate(schema.values())
    ]
    rescued_json = F.when(
        F.col("_members") != "", F.concat(F.lit("{"), "_members", F.lit("}"))
    )
    return (
        lines.where(~is_blank(F.col("line_text")))
        .withColumn("_fields", split_fields(F.col("line_text")))
        .withColumn("_members", F.array_join(json_members, ","))
        .select(*keep, *values, rescued_json.alias(RESCUED_DATA))
    )


def recover_rescued_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column of ``fields`` from its rescued field, adding missing columns."""
    if not fields:
        return records
    values = {column: F.col("_rescued")[field] for column, field in fields.items()}
    for column in set(fields).intersection(records.columns):
        values[column] = F.coalesce(named(column), values[column])
    parsed = records.withColumn("_rescued", parse_json_object(F.col(RESCUED_DATA)))
    return parsed.withColumns(values).drop("_rescued")


def _unnamed_field(position: Column) -> Column:
    name = F.concat(F.lit("_c"), position.cast("string"))
    return F.struct(position.alias("position"), name.alias("name"))


def _rescued_header_fields(names: Column, schema_names: list[str]) -> Column:
    """Return the ``position`` and ``name`` of each header field not mapped to a schema column."""

    def rescue_if_unmapped(name: Column, position: Column) -> Column:
        is_empty_or_duplicate = (name == "") | (
            F.array_position(names, name) <= position
        )
        field = F.struct(position.alias("position"), name.alias("name"))
        return F.when(is_empty_or_duplicate, _unnamed_field(position)).when(
            ~name.isin(schema_names), field
        )

    return F.array_compact(F.transform(names, rescue_if_unmapped))


def _rescued_member(field: Column) -> Column:
    value = F.get("_fields", field["position"])
    return F.when(value != "", format_json_member(field["name"], value))
