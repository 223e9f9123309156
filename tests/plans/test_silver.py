from dataclasses import replace

import pytest

from starloom import AS_LANDED, AppendTable, ProgressLost, RuleViolation, SilverSpec
from starloom.functions.times import utc_now
from starloom.operators.watermark import filter_after_watermark
from starloom.plans.silver import append_to_silver, silver_rows, upsert_into_silver
from tests.compare import collect_sorted_rows
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    StreamSource,
    day,
    count_rows_scanned,
    stopped_after,
)

BRONZE_SCHEMA = "line_id bigint, id string, amount string, rescued_data string, landed_at timestamp_ntz"
HAS_ID = {"has_id": "id IS NOT NULL"}
APPEND_SPEC = SilverSpec("sales", types={"amount": "double"}, drop_unless=HAS_ID)
UPSERT_SPEC = SilverSpec(
    "sales", keys=("id",), types={"amount": "double"}, fail_unless=HAS_ID
)


@pytest.fixture
def feed(folder):
    return StreamSource(folder / "bronze", BRONZE_SCHEMA)


def line(line_id: int, key: str | None, amount: str | None, landed: int = 1) -> tuple:
    return line_id, key, amount, None, day(landed)


def test_append_casts_types_adds_timestamp_and_counts_dropped_rows(feed, folder):
    target = AppendTable(folder / "silver")
    quarantine = AppendTable(folder / "rejected")
    stream = feed.send([line(1, "a", "1.5"), line(1, "a", "1.5"), line(2, None, "2")])
    assert append_to_silver(stream, target, APPEND_SPEC, day(5), quarantine) == {
        "has_id": 1
    }
    stream = feed.send([line(3, "", "x")])
    assert append_to_silver(stream, target, APPEND_SPEC, day(6)) == {"has_id": 0}
    assert append_to_silver(stream, target, APPEND_SPEC, day(7)) == {"has_id": 0}

    expected = [("", None, day(6)), ("a", 1.5, day(5)), ("a", 1.5, day(5))]
    assert (
        collect_sorted_rows(target.read(), "id", "amount", "ingested_at_silver")
        == expected
    )
    assert "rescued_data" not in target.read().columns
    assert collect_sorted_rows(quarantine.read(), "amount", "failed_rules") == [
        ("2", "has_id")
    ]


def test_append_is_idempotent_after_crash_before_checkpoint(feed, folder):
    target = AppendTable(folder / "silver")
    stream = feed.send([line(1, "a", "1")])
    with stopped_after(AppendTable, "append"):
        append_to_silver(stream, target, APPEND_SPEC)
    append_to_silver(stream, target, APPEND_SPEC)
    assert collect_sorted_rows(target.read(), "id") == [("a",)]


def test_rule_violation_blocks_upsert_until_rows_are_quarantined(feed, folder, table):
    upsert_into_silver(feed.send([line(1, "a", "1")]), table, UPSERT_SPEC)
    for batch in (
        [line(2, "a", "2", 2), line(3, None, "3", 2)],
        [line(4, "b", "4", 3)],
    ):
        with pytest.raises(RuleViolation, match="has_id"):
            upsert_into_silver(feed.send(batch), table, UPSERT_SPEC)
        assert collect_sorted_rows(table.read(), "id", "amount") == [("a", 1.0)]

    quarantine = AppendTable(folder / "rejected")
    failure_counts = upsert_into_silver(
        feed.table.read_stream(), table, UPSERT_SPEC, set_aside=quarantine
    )
    assert failure_counts == {"has_id": 1}
    assert collect_sorted_rows(table.read(), "id", "amount") == [("a", 2.0), ("b", 4.0)]
    assert collect_sorted_rows(quarantine.read(), "line_id") == [(3,)]


def test_upsert_supports_drop_rules_and_append_supports_fail_rules(feed, folder, table):
    stream = feed.send([line(1, "a", "1"), line(2, None, "2")])
    drop_spec = replace(APPEND_SPEC, keys=("id",))
    assert upsert_into_silver(stream, table, drop_spec) == {"has_id": 1}
    assert collect_sorted_rows(table.read(), "id") == [("a",)]

    target = AppendTable(folder / "silver")
    with pytest.raises(RuleViolation, match="has_id"):
        append_to_silver(stream, target, replace(UPSERT_SPEC, keys=()))
    assert target.read().isEmpty()


def test_upsert_deduplicates_null_keys_when_allowed(feed, table):
    for line_id in (1, 2):
        upsert_into_silver(
            feed.send([line(line_id, None, "1")]), table, SilverSpec("s", ("id",))
        )
    assert collect_sorted_rows(table.read(), "line_id") == [(2,)]


def test_upsert_raises_instead_of_dropping_new_column(feed, table):
    stream = feed.send([line(1, "a", "1")])
    upsert_into_silver(stream, table, UPSERT_SPEC)
    with pytest.raises(ValueError, match="no room for the columns channel:string"):
        upsert_into_silver(
            stream, table, replace(UPSERT_SPEC, recovered={"channel": "channel"})
        )


def test_arrival_order_breaks_ingestion_timestamp_ties_across_batches(feed, table):
    for row in (line(1, "a", "1", 2), line(2, "a", None, 2), line(3, "a", "3", 1)):
        feed.send([row])
    upsert_into_silver(
        feed.table.read_stream(max_batch_bytes=1), table, UPSERT_SPEC, day(9)
    )
    assert collect_sorted_rows(table.read(), "line_id", "amount") == [(2, None)]


@pytest.mark.parametrize("keyed", [False, True])
def test_incremental_read_skips_files_from_earlier_runs(feed, folder, table, keyed):
    load, spec = (
        (upsert_into_silver, UPSERT_SPEC) if keyed else (append_to_silver, APPEND_SPEC)
    )
    target = table if keyed else AppendTable(folder / "silver")
    for run_number in (1, 2, 3):
        load(
            feed.send([line(run_number, str(run_number), "1")]),
            target,
            spec,
            day(run_number),
        )
    incremental_df = filter_after_watermark(target.read(), day(2))
    assert collect_sorted_rows(incremental_df, "id") == [("3",)]
    assert count_rows_scanned(incremental_df) == 1


def test_ingestion_timestamp_defaults_to_utc_now(spark):
    start_time = utc_now()
    row = silver_rows(
        spark.createDataFrame([line(1, "a", "1")], BRONZE_SCHEMA), APPEND_SPEC
    ).first()
    assert start_time <= row.ingested_at_silver <= utc_now()


def test_rescued_fields_fill_nulls_and_new_columns(spark):
    rescued_json = '{"Amount":"2","Channel":"web"}'
    rows = [
        (1, "a", "1", rescued_json, day(1)),
        (2, "b", None, rescued_json, day(1)),
        line(3, "c", None),
    ]
    spec = replace(APPEND_SPEC, recovered={"amount": "Amount", "channel": "Channel"})
    silver_df = silver_rows(spark.createDataFrame(rows, BRONZE_SCHEMA), spec, AS_LANDED)
    assert collect_sorted_rows(silver_df, "amount", "channel") == [
        (1.0, "web"),
        (2.0, "web"),
        (None, None),
    ]


@pytest.mark.parametrize("keys", [(), ("id",)])
@pytest.mark.parametrize("sets_aside", [False, True])
def test_rules_validate_cast_values_and_quarantine_keeps_raw_values(
    feed, folder, table, keys, sets_aside
):
    rules = {"positive": "amount > 0", "priced": "amount IS NOT NULL"}
    spec = replace(
        APPEND_SPEC, keys=keys, drop_unless=rules, recovered={"amount": "Amount"}
    )
    load = upsert_into_silver if keys else append_to_silver
    target = table if keys else AppendTable(folder / "silver")
    quarantine = AppendTable(folder / "rejected") if sets_aside else None
    rows = [line(1, "a", "12.50"), line(2, "b", "abc"), line(3, "c", "-1")]
    stream = feed.send([*rows, (4, "d", None, '{"Amount":"7"}', day(1))])

    assert load(stream, target, spec, set_aside=quarantine) == {
        "positive": 2,
        "priced": 1,
    }
    assert collect_sorted_rows(target.read(), "id", "amount") == [
        ("a", 12.5),
        ("d", 7.0),
    ]
    if sets_aside:
        expected_failures = [("-1", "positive"), ("abc", "positive,priced")]
        assert (
            collect_sorted_rows(quarantine.read(), "amount", "failed_rules")
            == expected_failures
        )


@pytest.mark.parametrize("keyed", [False, True])
def test_populated_table_rejects_new_checkpoint(feed, folder, table, keyed):
    load, spec = (
        (upsert_into_silver, UPSERT_SPEC) if keyed else (append_to_silver, APPEND_SPEC)
    )
    target = table if keyed else AppendTable(folder / "silver")
    load(feed.send([line(1, "a", "1")]), target, spec)
    target.checkpoint = folder / "fresh"
    with pytest.raises(ProgressLost):
        load(feed.send([line(2, "b", "2")]), target, spec)
    assert collect_sorted_rows(target.read(), "id") == [("a",)]


def test_upsert_of_adjacent_keys_rewrites_at_most_two_files(feed, table, configure):
    configure(SIXTEEN_PARTITIONS_CONF)
    upsert_into_silver(
        feed.send([line(n, f"{n:04}", "1") for n in range(4000)]), table, UPSERT_SPEC
    )
    files_before = set(table.contents().files())
    updates = [line(n, f"{n:04}", "2", landed=2) for n in range(1700, 1800)]
    upsert_into_silver(feed.send(updates), table, UPSERT_SPEC)
    assert (
        len(files_before) == 16
        and 1 <= len(files_before - set(table.contents().files())) <= 2
    )
    assert collect_sorted_rows(table.read().groupBy("amount").count()) == [
        (1.0, 3900),
        (2.0, 100),
    ]
