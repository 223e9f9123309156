"""Incrementally maintain totals over the latest version of each key in a change stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.exact_sums import (
    shared_exponent,
    from_fixed_point,
    to_fixed_point,
)
from starloom.operators.matches import Matches
from starloom.operators.merge_rule import MergeRule
from starloom.operators.upsert import upsert
from starloom.sources.tables import MergeTable
from starloom.streaming.runner import run_available_now_into


@dataclass(frozen=True)
class TotalsSpec:
    """Aggregation settings: take the latest row per ``keys`` by ``sequence``, group by ``groups``.

    The totals table stores the row count in ``count_as`` and the sum of ``amount`` in ``sum_as``.
    The ``amount`` column must contain finite doubles.
    """

    keys: tuple[str, ...]
    sequence: tuple[str, ...]
    groups: tuple[str, ...]
    amount: str
    count_as: str
    sum_as: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The public columns of the totals table, excluding the internal exact-sum column."""
        return (*self.groups, self.count_as, self.sum_as)


def maintain_totals(
    changes: DataFrame, state_table: MergeTable, totals: MergeTable, spec: TotalsSpec
) -> None:
    """Add each batch's rows to the totals and retract the rows they replace.

    ``state_table`` holds one row per key, range-partitioned by key; only files with a replaced row
    are read in full. The totals are committed first, along with the batch ID, so a replayed batch
    is not counted twice. Rows with a null key are ignored.
    """
    required_columns = dict.fromkeys(
        [*spec.keys, *spec.sequence, *spec.groups, spec.amount]
    )
    changes = changes.select(*required_columns).dropna(subset=list(spec.keys))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_totals(matches: Matches) -> None:
            manifest = totals.contents()
            if manifest.note == f"batch {batch_id}":
                return
            deltas = manifest.read().select(*spec.groups, F.inline("_exact"))
            upserted = matches.new_rows().unionByName(
                matches.updated_rows().drop("_copies")
            )
            deltas = deltas.unionByName(
                _compute_deltas(
                    upserted if matches.ignored else matches.source, spec, 1
                )
            )
            if matches.files:
                deltas = deltas.unionByName(
                    _compute_deltas(matches.replaced_rows(), spec, sign=-1)
                )
            totals.replace(_aggregate_deltas(deltas, spec), note=f"batch {batch_id}")

        upsert(
            state_table,
            batch_df,
            MergeRule(spec.keys, spec.sequence),
            on_matches=update_totals,
        )

    state_table.create(changes.schema)
    totals.create(
        _aggregate_deltas(_compute_deltas(changes, spec, sign=1), spec).schema
    )
    run_available_now_into(changes, totals, apply_batch)


def _compute_deltas(df: DataFrame, spec: TotalsSpec, sign: int) -> DataFrame:
    amount = F.col(spec.amount) * sign
    return df.withColumn("_exponent", shared_exponent(amount)).select(
        *spec.groups,
        "_exponent",
        F.lit(sign).cast("bigint").alias("_rows"),
        to_fixed_point(amount, F.col("_exponent")).alias("_units"),
    )


def _aggregate_deltas(deltas: DataFrame, spec: TotalsSpec) -> DataFrame:
    # collect_list is bounded: each group has one row per shared exponent, fewer than 300 in all.
    return (
        deltas.groupBy(*spec.groups, "_exponent")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_units").alias("_units"))
        .where(F.col("_rows") > 0)
        .groupBy(*spec.groups)
        .agg(
            F.sum("_rows").alias(spec.count_as),
            F.sum(from_fixed_point(F.col("_units"), F.col("_exponent"))).alias(
                spec.sum_as
            ),
            F.collect_list(F.struct("_exponent", "_rows", "_units")).alias("_exact"),
        )
    )
