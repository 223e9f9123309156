"""End-to-end ticketing tests, from landing files to star schema. All people and places are fictional."""

import json
from contextlib import suppress
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from starloom import (
    AppendTable,
    Corrections,
    DimensionSpec,
    Lakehouse,
    MergeResult,
    Model,
    SilverSpec,
    StoragePath,
)
from starloom.cli import main
from starloom.plans.upkeep import compact, repair_keys
from starloom.ticketing.__main__ import main as run_job
from starloom.ticketing.model import FACT_BOOKINGS, SILVER, TICKETING
from tests.compare import collect_sorted_rows
from tests.support import SimulatedCrash, day, stopped_after, stopping_after

BOOKINGS_HEADER = "booking_id,passenger_id,flight_id,airport_id,amount,booking_date\n"
FIRST_DAY_FILES = {
    "bookings": BOOKINGS_HEADER
    + "B1,P1,F1,A1,10,2024-01-01\nB2,P2,F1,A1,20,2024-01-01\nB3,,F1,A1,1,\n",
    "flights": "flight_id,airline,flight_date\nF1,Example Air,2024-02-01\n",
    "passengers": "passenger_id,full_name\nP1,Ann Example\n",
    "airports": "airport_id,airport_name\nA1,Example Field\n",
}
SECOND_DAY_FILES = {
    "bookings": BOOKINGS_HEADER
    + "B1,P1,F1,A1,0,2024-01-01\nB4,P2,F1,A1,40,2024-01-02\n",
    "passengers": "full_name,passenger_id\nBo Example,P2\nAnn Sample,P1\n",
}
FACT_COLUMNS = ("booking_id", "amount", "dim_passenger_key")
FACTS_AFTER_TWO_DAYS = [("B1", 0.0, 1), ("B2", 20.0, None), ("B4", 40.0, 2)]


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, tmp_path, TICKETING)


@pytest.fixture
def deliver(lakehouse, tmp_path):
    def write_files(file_name: str, csv_by_source: dict[str, str]) -> None:
        lakehouse.create_folders()
        for source, text in csv_by_source.items():
            (tmp_path / "landing" / source / file_name).write_text(text, "utf-8")

    return write_files


def versions(lakehouse: Lakehouse) -> dict[str, int]:
    return {name: table.version() for name, table in lakehouse.tables().items()}


def test_daily_run_loads_star_schema_incrementally_and_is_noop_without_new_files(
    lakehouse, deliver
):
    deliver("1.csv", FIRST_DAY_FILES)
    assert lakehouse.run(day(2)).rule_failures["bookings"] == {"rule1": 0, "rule2": 1}
    assert collect_sorted_rows(lakehouse.silver("business").read(), "booking_id") == [
        ("B1",)
    ]

    deliver("2.csv", SECOND_DAY_FILES)
    report = lakehouse.run(day(3))
    assert (
        report.gold["fact_bookings"]
        == report.gold["dim_passengers"]
        == MergeResult(1, 1)
    )
    facts_df = lakehouse.gold("fact_bookings").read()
    assert collect_sorted_rows(facts_df, *FACT_COLUMNS) == FACTS_AFTER_TWO_DAYS
    business_df = lakehouse.silver("business").read().where("booking_id = 'B1'")
    columns = (
        "bookings_ingested_at_silver",
        "passengers_ingested_at_silver",
        "full_name",
    )
    assert collect_sorted_rows(business_df, *columns) == [
        (day(n), day(3), "Ann Sample") for n in (2, 3)
    ]

    versions_before = versions(lakehouse)
    assert not any(lakehouse.run(day(4)).gold.values())
    assert versions(lakehouse) == versions_before


def test_run_interrupted_after_every_step_produces_same_tables(lakehouse, deliver):
    deliver("1.csv", FIRST_DAY_FILES)
    lakehouse.run(day(2))
    deliver("2.csv", SECOND_DAY_FILES)

    def try_run() -> bool:
        with stopping_after(StoragePath, "rename_to"), suppress(SimulatedCrash):
            lakehouse.run(day(3))
            return True
        return False

    assert not try_run()
    assert any(try_run() for _ in range(20))
    assert (
        collect_sorted_rows(lakehouse.gold("fact_bookings").read(), *FACT_COLUMNS)
        == FACTS_AFTER_TWO_DAYS
    )
    row_counts = {
        name: table.read().count() for name, table in lakehouse.tables().items()
    }
    expected = {"bronze_bookings": 5, "silver_bookings": 4, "silver_business": 4}
    assert row_counts.items() >= expected.items()


def test_fact_load_is_deferred_until_all_dimension_sources_have_data(
    spark, tmp_path, deliver
):
    sources = tuple(replace(source, columns=None) for source in TICKETING.sources)
    lakehouse = Lakehouse(spark, tmp_path, replace(TICKETING, sources=sources))
    deliver(
        "1.csv",
        {name: text for name, text in FIRST_DAY_FILES.items() if name != "airports"},
    )
    assert lakehouse.run(day(2)).gold.keys() == {"dim_flights", "dim_passengers"}
    deliver("1.csv", {"airports": FIRST_DAY_FILES["airports"]})
    lakehouse.run(day(3))
    assert collect_sorted_rows(
        lakehouse.gold("fact_bookings").read(), "dim_airport_key"
    ) == [(1,), (1,)]


def test_gold_tables_can_be_loaded_individually(lakehouse, deliver):
    deliver("1.csv", FIRST_DAY_FILES)
    lakehouse.ingest()
    lakehouse.update_silver(day(2))
    assert lakehouse.load_gold(tables=["dim_flights"]) == {
        "dim_flights": MergeResult(inserted=1)
    }
    assert lakehouse.load_gold(tables=["fact_bookings"]) == {}
    backfill_results = lakehouse.load_gold(since=day(1), tables=["dim_flights"])
    assert backfill_results == {"dim_flights": MergeResult(ignored=1)}
    assert lakehouse.dimensions().keys() == {"dim_flights"}


def test_new_silver_table_is_backfilled_from_full_bronze_history(
    spark, lakehouse, deliver
):
    deliver("1.csv", {"bookings": "booking_id,channel\nB1,web\n"})
    lakehouse.ingest(["bookings"])
    sales_spec = SilverSpec(
        "sales", source="bookings", recovered={"channel": "channel"}
    )
    updated_lakehouse = Lakehouse(
        spark, lakehouse.root, Model(TICKETING.sources, (sales_spec,))
    )
    updated_lakehouse.update_silver()
    assert collect_sorted_rows(
        updated_lakehouse.silver("sales").read(), "booking_id", "channel"
    ) == [("B1", "web")]


def test_published_views_stay_current_after_loads_and_maintenance(
    spark, lakehouse, deliver
):
    def assert_views_current(*names: str) -> None:
        for name in names:
            view_df = spark.table(f"sales.{name}")
            table_df = lakehouse.tables()[name].read()
            assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
                table_df.dtypes,
                collect_sorted_rows(table_df),
            )
            assert sorted(view_df.inputFiles()) == sorted(table_df.inputFiles())

    lakehouse.publish("sales")
    for day_number, files in enumerate([{}, FIRST_DAY_FILES, SECOND_DAY_FILES], 1):
        deliver(f"{day_number}.csv", files)
        lakehouse.run(day(day_number))
        assert_views_current(*lakehouse.tables())
    repair_keys(lakehouse.gold("fact_bookings"), lakehouse.dimensions(), FACT_BOOKINGS)
    assert_views_current("fact_bookings")
    compact(lakehouse.gold("fact_bookings"), ["booking_id"])
    assert_views_current("fact_bookings")


def test_gold_load_supports_catalog_sources_and_targets(spark, tmp_path):
    spec = DimensionSpec(
        "marts.dim_shops", "crm.shops", ("id",), "shop_key", stamp="changed"
    )
    lakehouse = Lakehouse(spark, tmp_path, Model(dimensions=(spec,)))
    spark.sql("CREATE SCHEMA crm")
    for rows in ([("b", "B", day(1))], [("a", "A", day(2)), ("b", "B2", day(2))]):
        shops_df = spark.createDataFrame(
            rows, "id string, name string, changed timestamp_ntz"
        )
        shops_df.write.saveAsTable("crm.shops", mode="append")
        lakehouse.load_gold()
    assert collect_sorted_rows(spark.table("marts.dim_shops"), "shop_key", "name") == [
        (1, "B2"),
        (2, "A"),
    ]


def test_full_refresh_recovers_from_lost_checkpoint_and_preserves_surrogate_keys(
    lakehouse, deliver, capsys
):
    deliver("1.csv", {**FIRST_DAY_FILES, "passengers": "passenger_id\nP2\n"})
    lakehouse.run(day(2))
    checkpoint = lakehouse.bronze("bookings").checkpoint
    checkpoint.rename_to(lakehouse.root / "misplaced")
    deliver("2.csv", SECOND_DAY_FILES)
    assert main(["run", str(lakehouse.root)]) == 1
    assert "full refresh" in capsys.readouterr().err

    assert main(["refresh", str(lakehouse.root)]) == 0
    expected = [("B1", 0.0, 2), ("B2", 20.0, 1), ("B4", 40.0, 1)]
    assert (
        collect_sorted_rows(lakehouse.gold("fact_bookings").read(), *FACT_COLUMNS)
        == expected
    )
    assert lakehouse.bronze("bookings").read().count() == 5
    assert str(lakehouse.root / "bronze") in lakehouse.unused_paths()


def test_replay_loads_corrected_rows_once_without_overwriting_newer_rows(
    spark, tmp_path, deliver
):
    bookings_spec = replace(
        SILVER["bookings"], drop_unless={"priced": "amount IS NOT NULL"}
    )
    model = Model(
        TICKETING.sources[:1],
        (bookings_spec,),
        facts=(replace(FACT_BOOKINGS, links=()),),
    )
    lakehouse = Lakehouse(spark, tmp_path, model)
    daily_batches = ['B1,1\nB2,"2,5"\nB3,none\n', 'B1,"1,5"\nB2,3\n', "B4,4\n"]
    for day_number, lines in enumerate(daily_batches, 1):
        deliver(f"{day_number}.csv", {"bookings": "booking_id,amount\n" + lines})
        lakehouse.run(day(day_number), set_aside=["bookings"])

    decimal_comma_fix = Corrections(rewritten={"amount": "replace(amount, ',', '.')"})
    with stopped_after(AppendTable, "append"):
        lakehouse.replay("bookings", decimal_comma_fix)
    lakehouse.replay("bookings", decimal_comma_fix)
    facts_df = lakehouse.gold("fact_bookings").read()
    assert collect_sorted_rows(facts_df, "booking_id", "amount") == [
        ("B1", 1.5),
        ("B2", 3.0),
        ("B4", 4.0),
    ]
    assert lakehouse.silver("bookings").read().count() == 5
    assert collect_sorted_rows(lakehouse.rejected("bookings").held(), "amount") == [
        ("none",)
    ]

    versions_before = versions(lakehouse)
    assert (
        lakehouse.replay("bookings", decimal_comma_fix) == 0
        and versions(lakehouse) == versions_before
    )


def test_unknown_source_or_dimension_fails_fast(lakehouse):
    with pytest.raises(ValueError, match="no source named hotels"):
        lakehouse.ingest(["hotels"])
    with pytest.raises(ValueError, match="no dimension named dim_airports"):
        Model(facts=TICKETING.facts)


def test_cli_supports_load_quarantine_repair_and_report_workflow(
    deliver, tmp_path, capsys
):
    def run_cli(command: str, *options: str) -> str:
        assert main([command, str(tmp_path), *options]) == 0
        return capsys.readouterr().out

    assert json.loads(run_cli("setup"))["flights"] == f"{tmp_path}/landing/flights"
    deliver("1.csv", FIRST_DAY_FILES)
    assert json.loads(run_cli("run"))["gold"]["fact_bookings"]["inserted"] == 2
    assert "landing/bookings/1.csv" in run_cli("files")
    assert " 30.0|" in run_cli("totals", "amount")

    deliver("2.csv", {"passengers": SECOND_DAY_FILES["passengers"] + "No Id,\n"})
    run_cli("ingest", "--sources", "passengers")
    assert main(["silver", str(tmp_path)]) == 1
    assert "valid_passenger_id" in capsys.readouterr().err
    run_cli("silver", "--set-aside", "passengers")
    assert (
        json.loads(run_cli("gold", "--since", "2000-01-01"))["fact_bookings"]["ignored"]
        == 2
    )
    assert json.loads(run_cli("repair")) == {"fact_bookings": 1}
    run_cli("compact", "fact_bookings", "--by", "booking_date")
    assert any("/gold/fact_bookings/" in file for file in json.loads(run_cli("unused")))
    query = "SELECT full_name FROM fact_bookings JOIN dim_passengers USING (dim_passenger_key)"
    assert "Bo Example" in run_cli("sql", query)
    export_commands = {
        "files": [],
        "totals": ["amount"],
        "sql": ["SELECT * FROM range(50)"],
    }
    for name, options in export_commands.items():
        run_cli(name, *options, "--output", str(tmp_path / name))
    assert [len(pq.read_table(tmp_path / name)) for name in export_commands] == [
        5,
        1,
        50,
    ]
    assert json.loads(run_cli("widen", "dim_passengers")) == {"added": []}
    replay_output = run_cli("replay", "passengers", "--rewrite", "passenger_id", "'P9'")
    assert json.loads(replay_output) == {"released": 1}
    assert "No Id" in run_cli(
        "sql", "SELECT * FROM dim_passengers WHERE passenger_id = 'P9'"
    )

    for job in ("revenue_by_airline_month", "booking_lead_time_curve"):
        run_job([job, str(tmp_path)])
        assert "Example Air" in capsys.readouterr().out
