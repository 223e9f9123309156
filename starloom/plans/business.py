"""Denormalized business table: events joined to the current attributes of their members."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.columns import LINE_ID, LINEAGE_COLUMNS
from starloom.operators.lookup import LookupSpec, join_lookups
from starloom.sources.tables import AppendTable, MergeTable


@dataclass(frozen=True)
class BusinessSpec:
    """Configuration for a business table.

    ``events`` names the silver event table, and ``members`` maps each lookup table to its join keys.
    """

    name: str
    events: str
    members: Mapping[str, tuple[str, ...]]

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.events, *self.members)


def build_business_table(
    silver: Mapping[str, DataFrame], spec: BusinessSpec
) -> DataFrame:
    """Inner join events to every member table, returning one row per fully matched event.

    Columns shared by several tables, such as the timestamp, are prefixed with their table name.
    """
    events_df = silver[spec.events].drop(
        *[name for name in LINEAGE_COLUMNS if name != LINE_ID]
    )
    attributes = {
        table: [
            name
            for name in silver[table].columns
            if name not in (*keys, *LINEAGE_COLUMNS)
        ]
        for table, keys in spec.members.items()
    }
    name_counts = Counter(
        name for names in [events_df.columns, *attributes.values()] for name in names
    )
    join_columns = {key for keys in spec.members.values() for key in keys}

    def get_output_name(table: str, name: str) -> str:
        return f"{table}_{name}" if name_counts[name] > 1 else name

    event_columns = [name for name in events_df.columns if name not in join_columns]
    renamed_df = events_df.withColumnsRenamed(
        {name: get_output_name(spec.events, name) for name in event_columns}
    )
    lookups = []
    for table, keys in spec.members.items():
        lookup_columns = {
            get_output_name(table, name): name for name in attributes[table]
        }
        lookups.append(LookupSpec(silver[table], keys, lookup_columns, how="inner"))
    return join_lookups(renamed_df, lookups, origin=events_df)


def refresh_business_table(
    silver: Mapping[str, AppendTable | MergeTable],
    target: MergeTable,
    spec: BusinessSpec,
) -> bool:
    """Rebuild the table unless its input versions are unchanged. Return whether it was rebuilt."""
    input_versions = ", ".join(
        f"{name}@{silver[name].version()}" for name in spec.inputs
    )
    if target.exists() and target.contents().note == input_versions:
        return False
    input_dfs = {name: silver[name].read() for name in spec.inputs}
    target.replace(build_business_table(input_dfs, spec), note=input_versions)
    return True
