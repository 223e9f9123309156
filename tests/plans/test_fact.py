from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom import DimensionSpec, FactSpec, Link, MergeResult, load_fact
from starloom.plans.fact import fact_rows, stream_into_fact, with_dimension_attributes
from starloom.plans.upkeep import (
    compact,
    compute_control_totals,
    validate_surrogate_keys,
    remove_duplicates,
    repair_keys,
)
from starloom.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    StreamSource,
    day,
    count_rows_read,
    count_rows_scanned,
    count_rows_shuffled,
)

DIM_PLACES = DimensionSpec("dim_places", "places", ("place",), "place_key")
SPEC = FactSpec(
    "fact_trips",
    source="trips",
    keys=("trip",),
    columns=("trip", "start", "end", "stamp"),
    links=(
        Link(DIM_PLACES, ("start",), "start_key"),
        Link(DIM_PLACES, ("end",), "end_key"),
    ),
    stamp="stamp",
    tie_break=("line",),
)
TRIPS_SCHEMA = "trip int, start string, end string, stamp timestamp_ntz, line int"
KEYS = ("trip", "start_key", "end_key")


@pytest.fixture
def places(spark):
    def make_dimensions(names: str):
        members = list(enumerate(names, 1))
        return {
            DIM_PLACES.name: spark.createDataFrame(
                members, "place_key bigint, place string"
            )
        }

    return make_dimensions


@pytest.fixture
def trips(spark):
    return lambda *rows: spark.createDataFrame(list(rows), TRIPS_SCHEMA)


@pytest.fixture
def many_trips(spark, folder):
    """Stage 5000 trips starting at a. The first ten end at c and the rest at b."""
    columns = [
        "id AS trip",
        "'a' AS start",
        "if(id < 10, 'c', 'b') AS end",
        "1 AS line",
    ]
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' AS stamp"
    return stage(spark.range(5000).selectExpr(*columns, timestamp_expr), folder)


def test_loads_latest_row_per_key_with_surrogate_key_per_dimension_role(
    trips, places, table
):
    source_df = trips(
        (1, "a", "a", day(1), 1), (1, "a", "b", day(1), 2), (2, None, "z", day(1), 3)
    )
    assert load_fact(source_df, places("ab"), table, SPEC) == MergeResult(inserted=2)
    assert not load_fact(source_df, places("ab"), table, SPEC)
    assert collect_sorted_rows(table.read(), *KEYS) == [(1, 1, 2), (2, None, None)]


def test_backfill_inserts_late_rows_but_only_repair_fixes_surrogate_keys(
    trips, places, table
):
    initial_row = (1, "a", "b", day(3), 1)
    late_row = (2, "b", "a", day(2), 2)
    load_fact(trips(initial_row), places("a"), table, SPEC)
    result = load_fact(
        trips(initial_row, late_row), places("ab"), table, SPEC, since=day(1)
    )
    assert result == MergeResult(inserted=1, ignored=1)
    validation_df = validate_surrogate_keys(
        table.read(), places("ab")[DIM_PLACES.name], SPEC.links[1]
    )
    assert collect_sorted_rows(validation_df, "trip", "verdict") == [
        (1, "repairable"),
        (2, "ok"),
    ]

    assert collect_sorted_rows(
        repair_keys(table, places("ab"), SPEC), "repaired_keys"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(table.read(), *KEYS, "stamp") == [
        (1, 1, 2, day(3)),
        (2, 2, 1, day(2)),
    ]
    assert "repaired_keys" not in table.read().columns
    assert collect_sorted_rows(
        repair_keys(table, places("ab"), SPEC), "repaired_keys"
    ) == [(0,), (0,)]


def test_stream_accepts_late_rows_and_breaks_ties_across_batches(folder, places, table):
    stream = StreamSource(folder / "trips", TRIPS_SCHEMA)
    spec = replace(SPEC, columns=(*SPEC.columns, "line"))
    late_rows = [(1, "a", "a", day(5), 7), (2, "a", "a", day(1), 1)]
    for batch in ([(1, "a", "b", day(5), 8)], late_rows):
        stream_into_fact(stream.send(batch), places("ab"), table, spec)
    assert collect_sorted_rows(table.read(), *KEYS) == [(1, 1, 2), (2, 1, 1)]


def test_remove_duplicates_is_idempotent(trips, table):
    table.replace(
        trips(*[(1, "a", "b", day(day_number), 1) for day_number in (1, 2, 2)])
    )
    assert collect_sorted_rows(
        remove_duplicates(table, SPEC), "stamp", "removed_rows"
    ) == [(day(2), 2)]
    assert collect_sorted_rows(
        remove_duplicates(table, SPEC), "stamp", "removed_rows"
    ) == [(day(2), 0)]


def test_control_totals_count_rows_keys_and_complete_facts_per_day(trips, places):
    source_df = trips(
        (1, "a", "b", day(1), 5), (1, "a", "z", day(1), 6), (2, "a", "a", day(2), None)
    )
    spec = replace(SPEC, columns=(*SPEC.columns, "line"))
    totals_df = compute_control_totals(
        fact_rows(source_df, places("ab"), spec), spec, "line"
    )
    assert collect_sorted_rows(totals_df) == [
        (day(1).date(), 2, 1, 11, 1),
        (day(2).date(), 1, 1, None, 1),
    ]


def test_compaction_preserves_rows_and_splits_hot_key_across_files(spark, table):
    skewed_df = spark.range(0, 6000, numPartitions=20).selectExpr(
        "if(id % 2 = 0, 0, id) AS value"
    )
    table.replace(skewed_df)
    compact(table, ["value"], files=6)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(skewed_df)
    rows_per_file = collect_sorted_rows(
        table.read().groupBy(F.col("_metadata.file_name")).count(), "count"
    )
    assert len(rows_per_file) == 6
    assert rows_per_file[-1][0] < 1600


def test_compacted_files_overlap_only_at_boundaries_and_enable_data_skipping(
    spark, table
):
    table.replace(spark.range(0, 6000, numPartitions=6).selectExpr("id % 60 AS day"))
    assert count_rows_scanned(table.read().where("day = 25")) == 6000
    compact(table, ["day"], files=6)
    file_stats_df = (
        table.read().groupBy("_metadata.file_name").agg(F.min("day"), F.max("day"))
    )
    ranges = collect_sorted_rows(file_stats_df.drop("file_name"))
    assert all(prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:]))
    assert count_rows_scanned(table.read().where("day = 25")) < 2500


@pytest.mark.parametrize("also_resent", [[], [5]])
def test_updating_adjacent_keys_rewrites_at_most_two_files(
    trips, places, table, configure, also_resent
):
    def load_and_list_files(trip_ids, day_number):
        rows = [
            (n, "a", "b", day(1 if n in also_resent else day_number), 1)
            for n in trip_ids
        ]
        load_fact(trips(*rows), places("ab"), table, SPEC, since=datetime.min)
        return set(table.contents().files())

    configure(SIXTEEN_PARTITIONS_CONF)
    load_and_list_files([5], day_number=1)
    files_before = load_and_list_files(range(4000), day_number=2)
    assert (
        len(files_before) >= 16
        and 1
        <= len(files_before - load_and_list_files(range(1700, 1800), day_number=3))
        <= 2
    )
    assert collect_sorted_rows(table.read().groupBy("stamp").count())[-1] == (
        day(3),
        100,
    )


def test_detects_hot_keys_for_all_links_in_single_scan(
    spark, folder, places, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = [
        "id AS trip",
        "'a' AS start",
        "string(id) AS end",
        "localtimestamp() AS stamp",
    ]
    source_df = stage(spark.range(5000).selectExpr(*columns), folder)
    spec = replace(SPEC, links=(*SPEC.links, Link(DIM_PLACES, ("start",), "home_key")))
    assert (
        count_rows_read(spark, lambda: fact_rows(source_df, places("ab"), spec)) == 5000
    )


def test_large_dimension_joins_add_no_fact_shuffle(
    spark, folder, many_trips, places, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    places_df = places("ab")[DIM_PLACES.name].withColumn("label", F.upper("place"))
    dimensions = {DIM_PLACES.name: stage(places_df, folder)}
    # Expect two shuffles: one to select the latest row per key and one for range partitioning.
    assert (
        count_rows_shuffled(
            spark, lambda: load_fact(many_trips, dimensions, table, SPEC)
        )
        < 10_100
    )
    assert collect_sorted_rows(table.read(), *KEYS) == [
        (n, 1, None if n < 10 else 2) for n in range(5000)
    ]

    end_link_spec = replace(SPEC, links=SPEC.links[1:])
    enriched_df = with_dimension_attributes(
        table.read(), dimensions, end_link_spec, ["label"]
    )
    assert count_rows_shuffled(spark, enriched_df.collect) == 0
    assert collect_sorted_rows(enriched_df.groupBy("label").count()) == [
        ("B", 4990),
        (None, 10),
    ]


def test_repair_keys_shuffles_only_affected_rows_and_rewrites_only_their_files(
    spark, folder, many_trips, places, table, configure
):
    configure(SIXTEEN_PARTITIONS_CONF)
    load_fact(many_trips, places("ab"), table, SPEC)
    files_before = set(table.contents().files())
    dimensions = {DIM_PLACES.name: stage(places("abc")[DIM_PLACES.name], folder)}
    assert (
        count_rows_shuffled(spark, lambda: repair_keys(table, dimensions, SPEC)) < 100
    )
    assert (
        len(files_before) == 16
        and len(files_before - set(table.contents().files())) == 1
    )
    assert collect_sorted_rows(table.read(), *KEYS) == [
        (n, 1, 3 if n < 10 else 2) for n in range(5000)
    ]

    repaired_contents = table.contents()
    assert (
        collect_sorted_rows(repair_keys(table, dimensions, SPEC), "repaired_keys")
        == [(0,)] * 5000
    )
    assert table.contents() == repaired_contents


def test_fact_spec_requires_key_timestamp_and_link_columns():
    with pytest.raises(ValueError, match="must include end, stamp"):
        replace(SPEC, columns=("trip", "start"))
