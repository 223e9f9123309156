"""Orchestrate the layers of a model under one root directory, in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.columns import LOAD_RUN
from starloom.functions.names import named
from starloom.functions.times import utc_now
from starloom.operators.upsert import MergeResult
from starloom.plans.bronze import SourceSpec, ingest
from starloom.plans.business import BusinessSpec, refresh_business_table
from starloom.plans.dimension import (
    DimensionSpec,
    add_inferred_members,
    load_dimension,
    widen_dimension,
)
from starloom.plans.fact import Dimensions, FactSpec, load_fact, pending_rows
from starloom.plans.quarantine import Corrections, Quarantine, replay
from starloom.plans.silver import (
    AS_LANDED,
    SilverClock,
    SilverSpec,
    append_to_silver,
    upsert_into_silver,
)
from starloom.session import run_concurrently
from starloom.sources import catalog
from starloom.sources.paths import StoragePath
from starloom.sources.tables import AppendTable, MergeTable

log = logging.getLogger(__name__)

_REFRESHES = "refreshes"
_REBUILT_LAYERS = ("bronze", "silver", "rejected")


@dataclass(frozen=True)
class Model:
    """Table specifications for every layer."""

    sources: tuple[SourceSpec, ...] = ()
    silver: tuple[SilverSpec, ...] = ()
    business: tuple[BusinessSpec, ...] = ()
    dimensions: tuple[DimensionSpec, ...] = ()
    facts: tuple[FactSpec, ...] = ()

    def __post_init__(self) -> None:
        business_inputs = [name for spec in self.business for name in spec.inputs]
        linked_dimensions = [
            link.dimension.name for spec in self.facts for link in spec.links
        ]
        _require_known("source", [spec.bronze for spec in self.silver], self.sources)
        _require_known("silver table", business_inputs, self.silver)
        _require_known("dimension", linked_dimensions, self.dimensions)

    @property
    def gold(self) -> tuple[DimensionSpec | FactSpec, ...]:
        return (*self.dimensions, *self.facts)


@dataclass(frozen=True)
class RunReport:
    """Failure counts per rule for each silver table, and the merge result for each gold table."""

    rule_failures: dict[str, dict[str, int]]
    gold: dict[str, MergeResult]


class Lakehouse:
    """Manage a model's ``landing``, ``bronze``, ``silver``, ``rejected`` and ``gold`` directories.

    All load state is stored with the tables. Any step can be interrupted and rerun, and a step
    with no new data is a no-op. A gold table or its source can also be named ``schema.table``,
    in which case it is resolved through the session catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str | PathLike | StoragePath, model: Model
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.model = model

    def landing(self, source: str) -> StoragePath:
        return self.root / "landing" / source

    def bronze(self, source: str) -> AppendTable:
        return AppendTable(self._rebuilt_root() / "bronze" / source)

    def silver(self, name: str) -> AppendTable | MergeTable:
        append_only = any(
            spec.name == name and not spec.keys for spec in self.model.silver
        )
        return (AppendTable if append_only else MergeTable)(
            self._rebuilt_root() / "silver" / name
        )

    def rejected(self, name: str) -> Quarantine:
        return Quarantine(self._rebuilt_root() / "rejected" / name)

    def gold(self, name: str) -> MergeTable:
        if not catalog.is_catalog_name(name):
            return MergeTable(self.root / "gold" / name)
        path = catalog.ensure_table_location(self.spark, name)
        catalog.register_name(path, name)
        return MergeTable(path)

    def dimensions(self) -> Dimensions:
        """Return a DataFrame for each existing dimension, keyed by name."""
        tables = {spec.name: self.gold(spec.name) for spec in self.model.dimensions}
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def tables(self) -> dict[str, AppendTable | MergeTable]:
        """Return all existing tables by name. Non-gold names are prefixed with their layer."""
        model = self.model
        tables = {
            f"bronze_{spec.name}": self.bronze(spec.name) for spec in model.sources
        }
        for spec in (*model.silver, *model.business):
            tables[f"silver_{spec.name}"] = self.silver(spec.name)
            tables[f"rejected_{spec.name}"] = self.rejected(spec.name)
        for spec in model.gold:
            tables[spec.name] = self.gold(spec.name)
        return {name: table for name, table in tables.items() if table.exists()}

    def create_folders(self) -> None:
        """Create the landing directories so producers can deliver files before the first run."""
        for spec in self.model.sources:
            self.landing(spec.name).make_folder()

    def run(
        self,
        clock: SilverClock = None,
        set_aside: Collection[str] = (),
        run: int | None = None,
    ) -> RunReport:
        """Process all new landing files through bronze, silver and gold."""
        clock = clock or utc_now()
        self.ingest(run=run)
        rule_failures = self.update_silver(clock, set_aside, run)
        return RunReport(
            rule_failures, self.load_gold(None if clock == AS_LANDED else clock)
        )

    def full_refresh(
        self,
        clock: SilverClock = None,
        set_aside: Collection[str] = (),
        run: int | None = None,
    ) -> RunReport:
        """Rebuild bronze and silver from all landing files, and merge them into the gold tables.

        Use this to recover from lost load state. Surrogate keys are preserved. The layers are
        rebuilt in a new directory, which later runs use even if the refresh is interrupted.
        """
        (
            self.root / _REFRESHES / f"{len(self._roots()):06d}" / "_begun.json"
        ).create_json(True)
        return self.run(clock, set_aside, run)

    def ingest(
        self, sources: Collection[str] | None = None, run: int | None = None
    ) -> None:
        """Ingest new files from the given sources (default: all), creating their directories."""
        _require_known("source", sources or (), self.model.sources)

        def ingest_source(spec: SourceSpec) -> None:
            ingest(self.landing(spec.name), self.bronze(spec.name), spec, run)

        specs = [
            spec
            for spec in self.model.sources
            if sources is None or spec.name in sources
        ]
        run_concurrently(self.spark, ingest_source, specs)
        self.renew_names()

    def update_silver(
        self,
        clock: SilverClock = None,
        set_aside: Collection[str] = (),
        run: int | None = None,
    ) -> dict[str, dict[str, int]]:
        """Stream new bronze rows into the silver tables, then refresh the business tables.

        For each table in ``set_aside``, invalid rows are quarantined in its ``rejected`` table.
        If ``run`` is given, it is written to the ``load_run`` column of new rows. Returns the
        failure counts per table and rule.
        """
        _require_known("silver table", set_aside, self.model.silver)
        clock = clock or utc_now()

        def update_table(spec: SilverSpec) -> tuple[str, dict[str, int]]:
            load_fn = upsert_into_silver if spec.keys else append_to_silver
            quarantine = self.rejected(spec.name) if spec.name in set_aside else None
            stream_df = self.bronze(spec.bronze).read_stream(spec.max_batch_bytes)
            if run is not None:
                stream_df = stream_df.withColumn(LOAD_RUN, F.lit(run))
            failures = load_fn(
                stream_df, self.silver(spec.name), spec, clock, quarantine
            )
            log.info(
                "silver %s is up to date; rows that broke a rule: %s",
                spec.name,
                failures,
            )
            return spec.name, failures

        ready_specs = [
            spec for spec in self.model.silver if self.bronze(spec.bronze).exists()
        ]
        rule_failures = dict(run_concurrently(self.spark, update_table, ready_specs))
        for spec in self.model.business:
            inputs = {name: self.silver(name) for name in spec.inputs}
            if all(table.exists() for table in inputs.values()):
                refresh_business_table(inputs, self.silver(spec.name), spec)
        self.renew_names()
        return rule_failures

    def replay(
        self, name: str, corrections: Corrections, clock: datetime | None = None
    ) -> int:
        """Correct a silver table's quarantined rows and load the valid ones into silver and gold.

        Returns the number of rows released. The rest remain in quarantine unchanged.
        """
        _require_known("silver table", [name], self.model.silver)
        if not self.rejected(name).exists():
            return 0
        (spec,) = (spec for spec in self.model.silver if spec.name == name)
        downstream_tables = [
            gold.name for gold in self.model.gold if gold.source == name
        ]

        def load_downstream(released_df: DataFrame) -> None:
            # Released rows may advance a watermark, so load pending rows first or they are skipped.
            self.load_gold(clock, tables=downstream_tables)
            self.load_gold_from({name: released_df}, clock, since=datetime.min)

        return replay(
            self.rejected(name), self.silver(name), spec, corrections, load_downstream
        )

    def load_gold(
        self,
        clock: datetime | None = None,
        since: datetime | None = None,
        tables: Collection[str] | None = None,
    ) -> dict[str, MergeResult]:
        """Load the given gold tables (default: all) from their own watermarks or from ``since``.

        Dimensions load before facts. A table is skipped until its source and dimensions exist.
        """
        _require_known("gold table", tables or (), self.model.gold)
        specs = [
            spec for spec in self.model.gold if tables is None or spec.name in tables
        ]
        sources = {spec.name: self._source_rows(spec.source) for spec in specs}
        available_sources = {name: df for name, df in sources.items() if df is not None}
        unique_by = {spec.name: spec.keys for spec in self.model.silver}
        return self._load_gold(available_sources, clock or utc_now(), since, unique_by)

    def load_gold_from(
        self,
        silver: Mapping[str, DataFrame],
        clock: datetime | None = None,
        since: datetime | None = None,
        unique_by: Mapping[str, tuple[str, ...]] | None = None,
    ) -> dict[str, MergeResult]:
        """Load gold tables as ``load_gold`` does, but from the supplied silver DataFrames.

        ``unique_by`` maps each source to the key columns on which it is known to be unique.
        """
        dfs = {
            spec.name: silver[spec.source]
            for spec in self.model.gold
            if spec.source in silver
        }
        return self._load_gold(dfs, clock or utc_now(), since, unique_by or {})

    def widen(self, name: str, clock: datetime | None = None) -> list[str]:
        """Add new source columns to an existing dimension and return their names."""
        _require_known("dimension", [name], self.model.dimensions)
        (spec,) = (spec for spec in self.model.dimensions if spec.name == name)
        source_df = self._source_rows(spec.source)
        return (
            []
            if source_df is None
            else widen_dimension(source_df, self.gold(name), spec, clock)
        )

    def register_views(self) -> None:
        """Register the current snapshots of ``tables`` as views for ``spark.sql``."""
        self.renew_names()
        for name, table in self.tables().items():
            if not catalog.is_catalog_name(name):
                table.read().createOrReplaceTempView(name)

    def publish(self, schema: str) -> None:
        """Publish all current and future ``tables`` as catalog views in ``schema``.

        Every subsequent load, repair and compaction refreshes the views.
        """
        catalog.register_name(self.root, schema)
        self.renew_names()

    def renew_names(self) -> None:
        """Publish new tables and refresh catalog views left stale by an interrupted job."""
        schemas = catalog.get_registered_names(self.root)
        if schemas or any(
            catalog.is_catalog_name(spec.name) for spec in self.model.gold
        ):
            for name, table in self.tables().items():
                for schema in () if catalog.is_catalog_name(name) else schemas:
                    catalog.register_name(table.path, f"{schema}.{name}")
                catalog.refresh_views(table.path, table.as_sql)

    def unused_paths(self) -> list[str]:
        """List unreferenced paths: superseded files and layers replaced by a full refresh.

        Intended for an external retention job. Only call this while no load is running.
        """
        self.renew_names()
        old_layers = [
            root / layer for root in self._roots()[:-1] for layer in _REBUILT_LAYERS
        ]
        files = [
            file for table in self.tables().values() for file in table.unused_files()
        ]
        return [*[str(layer) for layer in old_layers if layer.exists()], *files]

    def _roots(self) -> list[StoragePath]:
        """Return every root directory used for bronze and silver, from oldest to current."""
        refreshes_dir = self.root / _REFRESHES
        return [self.root, *[refreshes_dir / name for name in refreshes_dir.names()]]

    def _rebuilt_root(self) -> StoragePath:
        return self._roots()[-1]

    def _source_rows(self, name: str) -> DataFrame | None:
        """Read a gold table's source. Returns None for a silver table that does not exist yet."""
        if catalog.is_catalog_name(name):
            self.spark.catalog.refreshTable(catalog.identifier(name))
            return self.spark.table(catalog.identifier(name))
        _require_known("silver table", [name], self.model.silver)
        return self.silver(name).read() if self.silver(name).exists() else None

    def _load_gold(
        self,
        sources_by_target: Mapping[str, DataFrame],
        clock: datetime,
        since: datetime | None,
        unique_by: Mapping[str, tuple[str, ...]],
    ) -> dict[str, MergeResult]:
        def run_dimension_load(spec: DimensionSpec) -> tuple[str, MergeResult]:
            source_df = sources_by_target[spec.name]
            target = self.gold(spec.name)
            is_unique = unique_by.get(spec.source) == spec.keys
            return spec.name, load_dimension(
                source_df, target, spec, clock, since, is_unique
            )

        def run_fact_load(spec: FactSpec) -> tuple[str, MergeResult]:
            source_df = sources_by_target[spec.name]
            target = self.gold(spec.name)
            return spec.name, load_fact(
                source_df, self.dimensions(), target, spec, since
            )

        dimension_specs = [
            spec for spec in self.model.dimensions if spec.name in sources_by_target
        ]
        results = dict(
            run_concurrently(self.spark, run_dimension_load, dimension_specs)
        )
        fact_specs = [
            spec
            for spec in self.model.facts
            if spec.name in sources_by_target
            and all(self.gold(link.dimension.name).exists() for link in spec.links)
        ]
        # Infer members sequentially, since several facts or roles can share a dimension.
        for spec in fact_specs:
            self._infer_members(sources_by_target[spec.name], spec, clock, since)
        results.update(run_concurrently(self.spark, run_fact_load, fact_specs))
        self.renew_names()
        log.info("gold is up to date: %s", results)
        return results

    def _infer_members(
        self,
        source_df: DataFrame,
        spec: FactSpec,
        clock: datetime,
        since: datetime | None,
    ) -> None:
        links = [link for link in spec.links if link.infer_members]
        if not links:
            return
        pending_df = pending_rows(source_df, self.gold(spec.name), spec, since)
        for link in links:
            keys_df = pending_df.select(
                *[named(name).alias(key) for name, key in link.on.items()]
            )
            add_inferred_members(
                keys_df, self.gold(link.dimension.name), link.dimension, clock
            )


def _require_known(kind: str, names: Collection[str], specs: tuple) -> None:
    unknown = sorted(set(names).difference(spec.name for spec in specs))
    if unknown:
        raise ValueError(f"the model has no {kind} named {', '.join(unknown)}")
