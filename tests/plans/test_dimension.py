from dataclasses import replace

import pytest

from starloom import DimensionSpec, MergeResult, load_dimension, widen_dimension
from starloom.plans.dimension import add_inferred_members, preview_changes
from tests.compare import collect_sorted_rows
from tests.support import SIXTEEN_PARTITIONS_CONF, day

SPEC = DimensionSpec("dim_shops", "shops", ("id",), "shop_key")
SHOPS_SCHEMA = "id string, name string, ingested_at_silver timestamp_ntz"


@pytest.fixture
def shops(spark):
    def make_df(*rows: tuple):
        values = [(key, name, day(day_number)) for key, name, day_number in rows]
        return spark.createDataFrame(values, SHOPS_SCHEMA)

    return make_df


@pytest.fixture
def loaded(shops, table):
    load_dimension(
        shops(("m", "M", 1), ("n", "N", 3), (None, "nobody", 3)), table, SPEC, day(10)
    )
    return table


def test_preserves_existing_surrogate_keys_and_assigns_new_keys_after_max(
    shops, loaded
):
    changes_df = shops(
        ("m", "outdated", 4), ("m", None, 5), ("z", "Z", 4), ("a", "A", 4)
    )
    assert load_dimension(changes_df, loaded, SPEC, day(20)) == MergeResult(
        inserted=2, updated=1
    )
    assert not load_dimension(changes_df, loaded, SPEC, day(30))
    assert collect_sorted_rows(loaded.read()) == [
        (1, "m", None, day(5), day(10), day(20)),
        (2, "n", "N", day(3), day(10), day(10)),
        (3, "a", "A", day(4), day(20), day(20)),
        (4, "z", "Z", day(4), day(20), day(20)),
    ]


def test_backfill_loads_late_rows_skipped_by_watermark(shops, loaded):
    late_df = shops(
        ("m", "M2", 2), ("n", "same stamp", 3), ("o", "O", 3), ("p", "too early", 1)
    )
    assert not load_dimension(late_df, loaded, SPEC, day(20))
    load_dimension(late_df, loaded, SPEC, day(20), since=day(1))
    expected = [("M2", day(20)), ("N", day(10)), ("O", day(20))]
    assert collect_sorted_rows(loaded.read(), "name", "updated_at") == expected


def test_surrogate_keys_start_at_one_after_empty_initial_load(shops, table):
    assert not load_dimension(shops(), table, SPEC)
    load_dimension(shops(("a", "A", 1)), table, SPEC)
    assert collect_sorted_rows(table.read(), "shop_key", "id") == [(1, "a")]


def test_supports_composite_natural_key_with_mixed_types(spark, table):
    spec = DimensionSpec(
        "dim_shelves", "shelves", ("hall", "row"), "key", stamp="changed"
    )
    schema = "hall int, row string, changed timestamp_ntz"
    for rows in (
        [(1, "11", day(1))],
        [(11, "1", day(2)), (1, "11", day(2)), (1, None, day(2))],
    ):
        load_dimension(spark.createDataFrame(rows, schema), table, spec)
    assert collect_sorted_rows(table.read(), "key", "hall", "row") == [
        (1, 1, "11"),
        (2, 11, "1"),
    ]


def test_inferred_member_keeps_surrogate_key_when_source_record_arrives(
    spark, shops, loaded
):
    ids_df = spark.createDataFrame([("m",), ("x",), ("x",), (None,)], "id string")
    assert collect_sorted_rows(
        add_inferred_members(ids_df, loaded, SPEC, day(11)), "shop_key", "name"
    ) == [(3, None)]
    assert add_inferred_members(ids_df, loaded, SPEC, day(12)).isEmpty()
    load_dimension(shops(("x", "X", 4)), loaded, SPEC, day(13))
    assert collect_sorted_rows(loaded.read())[-1] == (
        3,
        "x",
        "X",
        day(4),
        day(11),
        day(13),
    )


def test_preview_classifies_members_as_new_changed_or_unchanged(shops, loaded):
    changes_df = shops(("m", "M", 4), ("n", None, 4), ("o", "O", 4))
    preview_df = preview_changes(changes_df, loaded.read(), SPEC, ["name"])
    expected = [("m", "unchanged", ""), ("n", "changed", "name"), ("o", "new", None)]
    assert (
        collect_sorted_rows(preview_df, "id", "change_type", "changed_columns")
        == expected
    )


def test_preserves_source_audit_columns_and_rejects_name_collisions(spark, table):
    def make_source_df(name: str, updated_day: int):
        schema = (
            "id string, name string, created_at timestamp_ntz, Updated_At timestamp_ntz"
        )
        return spark.createDataFrame([("m", name, day(1), day(updated_day))], schema)

    spec = replace(SPEC, stamp="Updated_At")
    with pytest.raises(
        ValueError, match="overwrite its source's created_at, updated_at"
    ):
        load_dimension(make_source_df("M", 2), table, spec)
    spec = replace(spec, created_at="inserted_at", updated_at="written_at")
    with pytest.raises(ValueError, match="overwrite its source's name"):
        load_dimension(
            make_source_df("M", 2), table, replace(spec, surrogate_key="name")
        )

    load_dimension(make_source_df("M", 2), table, spec, day(10))
    assert load_dimension(make_source_df("M2", 3), table, spec, day(20)) == MergeResult(
        updated=1
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "m", "M2", day(1), day(3), day(10), day(20))
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "8k", "-1"])
def test_range_partitioned_load_assigns_contiguous_keys_and_preserves_unaffected_files(
    shops, table, configure, broadcast_limit
):
    configure(
        {
            **SIXTEEN_PARTITIONS_CONF,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    load_dimension(
        shops(*[(f"{n:04}", "old", 1) for n in range(0, 8000, 2)]), table, SPEC
    )
    files_before = set(table.contents().files())
    changes_df = shops(*[(f"{n:04}", "new", 2) for n in range(3000, 3200)])
    assert load_dimension(changes_df, table, SPEC) == MergeResult(
        inserted=100, updated=100
    )
    expected_ids = [f"{n:04}" for n in (*range(0, 8000, 2), *range(3001, 3200, 2))]
    assert collect_sorted_rows(table.read(), "shop_key", "id") == list(
        enumerate(expected_ids, 1)
    )
    assert table.read().where("name = 'new'").count() == 200
    assert files_before & set(table.contents().files())


def test_widen_dimension_backfills_new_columns_from_previously_loaded_source_rows(
    spark, loaded
):
    rows = [
        ("m", "M", day(1), "gold"),
        ("n", "N", day(3), "old"),
        ("n", "N2", day(4), "blue"),
    ]
    evolved_df = spark.createDataFrame(rows, f"{SHOPS_SCHEMA}, tier string")
    with pytest.raises(ValueError, match="lacks its source's tier"):
        load_dimension(evolved_df, loaded, SPEC)
    assert widen_dimension(evolved_df, loaded, SPEC, day(20)) == ["tier"]
    assert widen_dimension(evolved_df, loaded, SPEC, day(21)) == []
    assert collect_sorted_rows(loaded.read()) == [
        (1, "m", "M", "gold", day(1), day(10), day(20)),
        (2, "n", "N", None, day(3), day(10), day(10)),
    ]
    load_dimension(evolved_df, loaded, SPEC, day(22))
    assert collect_sorted_rows(loaded.read(), "shop_key", "tier") == [
        (1, "gold"),
        (2, "blue"),
    ]
