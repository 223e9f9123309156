"""Match an upsert's source rows to stored rows and derive the rows to insert, update and retain.

Each row set comes from a join against the matched keys, which are few in a typical load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators.addresses import (
    can_mask,
    extract_file_checksum,
    find_files_by_checksum,
    row_address,
    exclude_rows_by_address,
)
from starloom.operators.merge_rule import MergeRule
from starloom.operators.skew import fits_broadcast, replicate_rows
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage, stage_with_metrics
from starloom.sources.tables import TableManifest


@dataclass(frozen=True)
class Matches:
    """The keys of ``source`` that already exist in ``stored``.

    Attributes:
        per_key: One row per matched key, with its key and sequence columns, the number of stored
            rows it replaces (``_copies``), the ``_address`` of one of them, and the rule's
            ``on_update`` values (``_update``).
        files: The files containing the rows to replace.
        updated: The number of matched keys that replace a stored row.
        ignored: The number of matched keys that replace no rows.
        scratch: The folder for intermediate results.
    """

    stored: TableManifest
    source: DataFrame
    rule: MergeRule
    per_key: DataFrame
    files: list[str]
    updated: int
    ignored: int
    most_copies: int
    scratch: StoragePath

    def remaining_rows(self) -> list[DataFrame]:
        """Return the rows in ``files`` that are not replaced, as batches to write sequentially."""
        updates = self._winners()
        has_all_addresses = self.most_copies == 1
        return get_retained_rows(
            self.stored, self.files, updates, self.rule, self.scratch, has_all_addresses
        )

    def replaced_rows(self) -> DataFrame:
        """Return the rows in ``files`` that are replaced."""
        stored = self.stored.read(self.files)
        updates = self._winners().alias("source")
        is_replaced = self.rule.matches() & self.rule.replaces()
        return stored.alias("stored").join(updates, is_replaced, "left_semi")

    def updated_rows(self, less: int = 0) -> DataFrame:
        """Return one copy of each source row per stored row it replaces, minus ``less`` copies."""
        num_copies = F.col("_copies") - less
        overrides = self.rule.on_update
        keys = self.per_key.where(num_copies > 0)
        if less and not fits_broadcast(keys):
            # Duplicate keys are rare. Knowing their staged size, Spark need not shuffle the source.
            keys = stage(keys.hint("rebalance"), self.scratch)
        updated_df = self._join_source(keys, "inner").select(
            *[
                named(name, "source")
                for name in self.source.columns
                if name not in overrides
            ],
            *[named(name, "_update") for name in overrides],
            "_copies",
        )
        return replicate_rows(updated_df, num_copies, most=self.most_copies - less)

    def new_rows(self) -> DataFrame:
        """Return the source rows whose keys are not in the stored table."""
        return self._join_source(self.per_key, "left_anti")

    def _winners(self) -> DataFrame:
        return self.per_key.where("_copies > 0")

    def _join_source(self, keys: DataFrame, how: str) -> DataFrame:
        return self.source.alias("source").join(
            keys.alias("stored"), self.rule.matches(), how
        )


def find_matches(
    stored: TableManifest,
    source: DataFrame,
    rule: MergeRule,
    predicate: Column,
    scratch: StoragePath,
) -> Matches:
    """Match a source with one row per key against the stored rows that satisfy ``predicate``."""
    merge_cols = list(dict.fromkeys([*rule.keys, *rule.sequence]))
    update_cols = {"_address": F.col("_address")}
    agg_exprs = [
        F.count("_address").alias("_copies"),
        F.min("_address").alias("_address"),
    ]
    if rule.on_update:
        overrides = [F.expr(sql).alias(name) for name, sql in rule.on_update.items()]
        update_cols["_update"] = F.struct(*overrides)
        agg_exprs.append(F.max("_update").alias("_update"))

    observation = Observation()
    per_key = (
        stored.read()
        .withColumn("_address", row_address())
        .where(predicate)
        .alias("stored")
        .join(source.alias("source"), rule.matches())
        .select(
            *[named(name, "source") for name in merge_cols],
            *[
                F.when(rule.replaces(), value).alias(name)
                for name, value in update_cols.items()
            ],
        )
        .observe(
            observation, F.collect_set(extract_file_checksum("_address")).alias("files")
        )
        .groupBy(*map(named, merge_cols))
        .agg(*agg_exprs)
    )
    if not stored.parts:
        return Matches(stored, source, rule, per_key.limit(0), [], 0, 0, 0, scratch)
    per_key, counts = stage_with_metrics(
        per_key,
        scratch,
        updated=F.count_if(F.col("_copies") > 0),
        ignored=F.count_if(F.col("_copies") == 0),
        most_copies=F.zeroifnull(F.max("_copies")),
    )
    if rule.on_update and counts["most_copies"] > 1:
        raise ValueError(
            f"{stored.path} holds a key twice, so it is unclear which values to keep"
        )
    files = (
        find_files_by_checksum(set(observation.get["files"]), stored)
        if counts["updated"]
        else []
    )
    return Matches(stored, source, rule, per_key, files, **counts, scratch=scratch)


def get_retained_rows(
    base: TableManifest,
    files: list[str],
    updates: DataFrame,
    rule: MergeRule,
    scratch: StoragePath,
    has_all_addresses: bool = True,
) -> list[DataFrame]:
    """Return the rows in ``files`` not replaced by ``updates``, as batches to write sequentially.

    The rows are not shuffled if ``updates`` can be broadcast or the replaced rows can be masked by
    address. Masking requires ``updates`` to hold the ``_address`` of every row to replace, as
    indicated by ``has_all_addresses``. After a shuffle, rows are restored to their input
    partitions. Otherwise the files' key ranges would overlap, and later loads would rewrite all of
    them.
    """
    if not files:
        return []
    merge_cols = dict.fromkeys([*rule.keys, *rule.sequence])
    source = updates.select(*map(named, merge_cols)).alias("source")
    stored = base.read(files)
    is_replaced = rule.matches() & rule.replaces()
    if fits_broadcast(source):
        return [stored.alias("stored").join(source, is_replaced, "left_anti")]
    if has_all_addresses and can_mask(base, files):
        return exclude_rows_by_address(base, files, updates, scratch)
    return [
        stored.withColumn("_home", F.spark_partition_id())
        .alias("stored")
        .join(source, is_replaced, "left_anti")
        .repartitionById(stored.rdd.getNumPartitions(), "_home")
        .sortWithinPartitions(*map(named, rule.keys))
    ]
