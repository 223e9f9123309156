import re

import pytest
from pyspark.sql import functions as F

from starloom.operators.lookup import LookupSpec, join_lookup, join_lookups
from starloom.operators.skew import skew_join_condition
from starloom.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.support import get_physical_plan

NUM_ROWS = 120_000
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Skewed input where a third of the rows have join key 7 and a sixth have a null key."""
    member_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 5000 END AS member"
    )
    return spark.range(0, NUM_ROWS, numPartitions=32).selectExpr("id", member_expr)


@pytest.fixture
def members(spark):
    versions_df = spark.range(8000).selectExpr("id % 4000 AS member", "id")
    return versions_df.groupBy("member").agg(F.max("id").alias("label"))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_lookup_does_not_drop_or_duplicate_rows(spark, configure, settings):
    configure(settings)
    keys = [(1, "a"), (1, "a"), (1, "A"), (2, "a"), (None, "a")]
    df = spark.createDataFrame(keys, "number int, letter string")
    lookup_df = spark.createDataFrame(
        [(1, "a", 10), (None, "a", 20)], "n bigint, l string, key int"
    )
    join_keys = {"number": "n", "letter": "l"}
    result_df = join_lookup(df, lookup_df, join_keys, {"member_key": "key"}, origin=df)
    assert result_df.columns == ["number", "letter", "member_key"]
    assert collect_sorted_rows(result_df, "member_key") == [
        (10,),
        (10,),
        (None,),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, join_keys, [], how="inner", origin=df)
    ) == [(1, "a"), (1, "a")]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_hash_collisions_do_not_cause_false_matches(spark, nulls_match):
    # Spark's hash skips nulls, so these two keys collide.
    keys_df = spark.createDataFrame(
        [(["a", None],), ([None, "a"],), (None,)], "key array<string>"
    )
    condition = skew_join_condition(
        [F.col("one.key")], [F.col("other.key")], nulls_match
    )
    pairs = keys_df.alias("one").join(keys_df.alias("other"), condition).collect()
    assert len(pairs) == (3 if nulls_match else 2)
    assert all(left == right for left, right in pairs)


def test_small_lookup_is_broadcast_without_shuffle_or_salting(skewed, members, folder):
    plan = get_physical_plan(
        join_lookup(
            skewed, stage(members, folder), ["member"], ["label"], origin=skewed
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
    assert "_salt" not in plan


def test_small_input_prunes_large_lookup_with_broadcast_semi_join(
    spark, folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = stage(
        spark.createDataFrame([(7,), (7,), (-1,), (None,)], "member int"), folder
    )
    lookup_df = spark.range(100_000).selectExpr("id AS member", "id * 2 AS label")
    result_df = join_lookup(df, lookup_df, ["member"], ["label"], origin=df)
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(result_df))
    assert collect_sorted_rows(result_df) == [
        (-1, None),
        (7, 14),
        (7, 14),
        (None, None),
    ]


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(
    skewed, members, configure
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    result_df = join_lookup(skewed, members, ["member"], ["label"], origin=skewed)
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 8

    expected_df = skewed.join(members, "member", "left").select(*result_df.columns)
    assert result_df.count() == NUM_ROWS
    assert result_df.exceptAll(expected_df).isEmpty()


def test_aqe_skew_join_splits_unsampled_hot_key(skewed, members, configure):
    configure(NO_BROADCAST)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    configure({"spark.sql.shuffle.partitions": "64"})
    result_df = join_lookup(skewed, members, ["member"], ["label"]).agg(
        F.sum("id"), F.sum("label")
    )
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_bucketed_join_spreads_hot_and_null_keys_and_preserves_session_state(
    spark, skewed, members, folder, configure
):
    configure({**NO_BROADCAST, "spark.sql.files.maxPartitionBytes": "33m"})
    df = stage(skewed, folder)
    members = stage(members, folder)
    tables_before = collect_sorted_rows(spark.sql("SHOW TABLES"))
    result_df = join_lookups(
        df, [LookupSpec(members, ["member"], ["label"])], df, folder
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        result_df.where("member = 7").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    assert result_df.count() == NUM_ROWS
    assert result_df.exceptAll(
        df.join(members, "member", "left").select(*result_df.columns)
    ).isEmpty()
    assert collect_sorted_rows(spark.sql("SHOW TABLES")) == tables_before
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "33m"


@pytest.mark.parametrize("scratch", ["with space", "with[bracket]"])
def test_bucketed_join_handles_special_characters_and_shuffles_on_key_type_mismatch(
    spark, folder, configure, scratch
):
    configure(NO_BROADCAST)
    keys = [(1, "a"), (1, "a"), (2, "A"), (None, None)]
    df = stage(spark.createDataFrame(keys, "n int, `the.id` string"), folder)
    lookup_table = [(1, "a", 10), (2, "b", 20), (None, None, 30)]
    lookup_table = stage(
        spark.createDataFrame(lookup_table, "n bigint, id string, key int"), folder
    )
    lookups = [
        LookupSpec(lookup_table, ["n"], {"by n": "key"}),
        LookupSpec(lookup_table, {"the.id": "id"}, ["key"]),
    ]
    result_df = join_lookups(df, lookups, df, folder / scratch)
    assert result_df.columns == ["n", "the.id", "by n", "key"]
    assert collect_sorted_rows(result_df) == [
        *[(1, "a", 10, 10)] * 2,
        (2, "A", 20, None),
        (None,) * 4,
    ]
