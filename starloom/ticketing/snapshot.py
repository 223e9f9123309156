"""A read-only export of the ticket seller's tables, and writable copies to run loads on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.columns import ARRIVAL_ORDER, LANDED_AT, LOAD_RUN, SOURCE_FILE
from starloom.operators.casting import cast_columns
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import join_lookup
from starloom.operators.quality import filter_valid_rows
from starloom.operators.watermark import split_by_time
from starloom.plans.dimension import DimensionSpec
from starloom.plans.fact import Dimensions, FactSpec
from starloom.plans.lakehouse import Lakehouse, Model
from starloom.plans.silver import AS_LANDED, silver_rows
from starloom.session import run_concurrently
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import StagedWrite
from starloom.ticketing.model import COLUMNS, DIMENSIONS, ID_COLUMNS, SILVER, TICKETING

# The sales year is backfilled in up to three runs with these cutoffs, followed by a gold load.
MID_YEAR = datetime(2024, 7, 1)
DECEMBER = datetime(2024, 12, 1)
YEAR_END = datetime(2025, 1, 1)
RUN_CLOCKS = (MID_YEAR, DECEMBER, YEAR_END)
FINAL_RUN_CLOCK = datetime(2025, 1, 1, 6)

# Earlier gold loads missed deliveries after this time, so backdated refreshes start here.
BACKFILL_SINCE = datetime(2024, 1, 15)


def _string_columns_ddl(source: str) -> str:
    return ", ".join(f"{name} string" for name in COLUMNS[source])


# Explicit schemas avoid a Spark job for schema inference.
_INGESTION_COLUMNS_DDL = "rescued_data string, landed_at timestamp_ntz"
_AUDIT_COLUMNS_DDL = "ingested_at_silver timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
_SCHEMAS = {
    **{
        f"bronze_{name}": f"line_id bigint, {_string_columns_ddl(name)}, {_INGESTION_COLUMNS_DDL}"
        for name in COLUMNS
    },
    "prior_dim_airports": f"dim_airport_key bigint, {_string_columns_ddl('airports')}, {_AUDIT_COLUMNS_DDL}",
    "prior_dim_passengers": f"dim_passenger_key bigint, {_string_columns_ddl('passengers')}, {_AUDIT_COLUMNS_DDL}",
    "prior_dim_flights": f"""dim_flight_key bigint, flight_id string, airline string, origin string,
        destination string, flight_date date, {_AUDIT_COLUMNS_DDL}""",
    "prior_fact_bookings": """booking_id string, amount double, booking_date date,
        ingested_at_silver timestamp_ntz, airport_id string, flight_id string, passenger_id string,
        dim_passenger_key bigint, dim_flight_key bigint, dim_airport_key bigint""",
}


class Snapshot:
    """A folder with one ``<table>.parquet`` file or folder per table.

    Contains the bronze tables as ``bronze_<source>``, the gold tables from the previous load
    as ``prior_<table>``, and files pending ingestion as ``landing_files`` and ``landing_lines``.

    Also accepts the root folder of a ticketing lakehouse, exposing its bronze and gold tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def bronze(self, source: str) -> DataFrame:
        return self.table(f"bronze_{source}")

    def valid(self, source: str) -> DataFrame:
        """Return the bronze rows that pass the source's quality rules, without casting them."""
        return filter_valid_rows(self.bronze(source), SILVER[source].rules)

    def silver(self, source: str) -> DataFrame:
        """Return all valid rows, including superseded ones, typed and stamped with landing time."""
        return silver_rows(self.bronze(source), SILVER[source], AS_LANDED)

    def current(self, source: str, *columns: str) -> DataFrame:
        """Return the id and given columns of the latest valid row per id, cast to silver types."""
        output_columns = [ID_COLUMNS[source], *columns]
        versions_df = self.valid(source).select(
            *dict.fromkeys([*output_columns, *ARRIVAL_ORDER])
        )
        types = {
            name: dtype
            for name, dtype in SILVER[source].types.items()
            if name in columns
        }
        return cast_columns(
            get_latest_records(versions_df, [ID_COLUMNS[source]], ARRIVAL_ORDER).select(
                *output_columns
            ),
            types,
        )

    def with_flight(
        self, bookings_df: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Enrich each booking with the given columns from its flight's latest valid record."""
        flights_df = self.current("flights", *columns)
        bronze_bookings_df = self.bronze("bookings")
        return join_lookup(
            bookings_df,
            flights_df,
            ["flight_id"],
            columns,
            how,
            origin=bronze_bookings_df,
        )

    def stored(self, spec: DimensionSpec | FactSpec) -> DataFrame:
        return self.table(f"prior_{spec.name}")

    def dimensions(self) -> Dimensions:
        return {spec.name: self.stored(spec) for spec in DIMENSIONS}

    def lakehouse(
        self, *gold_specs: DimensionSpec | FactSpec, model: Model = TICKETING
    ) -> Lakehouse:
        """Create a lakehouse in the shared scratch folder with copies of the given gold tables."""
        lakehouse = Lakehouse(self.spark, create_scratch_folder(self.spark), model)

        def copy_table(spec: DimensionSpec | FactSpec) -> None:
            lakehouse.gold(spec.name).replace(self.stored(spec))

        run_concurrently(self.spark, copy_table, gold_specs)
        return lakehouse

    def schema(self, prefix: str) -> str:
        """Create a catalog schema located under the scratch folder and return its unique name."""
        name = f"{prefix}_{uuid4().hex}"
        folder = str(create_scratch_folder(self.spark).absolute())
        self.spark.sql(f"CREATE SCHEMA {name} LOCATION {{folder}}", folder=folder)
        return name

    def backfill(
        self, lakehouse: Lakehouse, sources: Sequence[str], cuts: Sequence[datetime]
    ) -> Iterator[int]:
        """Backfill bronze tables one period at a time, yielding the run number after each."""
        batches = {
            (source, run): batch_df
            for source in sources
            for run, batch_df in enumerate(
                split_by_time(self.bronze(source), LANDED_AT, cuts), 1
            )
        }

        def stage_batch(batch_key: tuple[str, int]) -> StagedWrite:
            return lakehouse.bronze(batch_key[0]).draft(batches[batch_key])

        staged_writes = dict(
            zip(batches, run_concurrently(self.spark, stage_batch, batches))
        )
        for run in range(1, len(cuts) + 2):
            for source in sources:
                lakehouse.bronze(source).publish(staged_writes[source, run], run)
            yield run

    def _read(self, name: str) -> DataFrame:
        lakehouse = Lakehouse(self.spark, self.folder, TICKETING)
        export_path = lakehouse.root / f"{name}.parquet"
        if export_path.exists():
            reader = (
                self.spark.read.schema(_SCHEMAS[name])
                if name in _SCHEMAS
                else self.spark.read
            )
            return reader.parquet(export_path.pattern)
        table = lakehouse.tables().get(name.removeprefix("prior_"))
        if table is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return table.read().drop(SOURCE_FILE, LOAD_RUN)
