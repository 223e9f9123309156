import operator
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom import MergeResult, MergeRule, MergeTable, Replace, upsert
from tests.compare import in_order, collect_sorted_rows
from tests.support import count_rows_shuffled, stopped_after

SCHEMA = "key string, version int, value string"
BY_VERSION = MergeRule(("key",), ("version",))
COMPARISONS = {
    Replace.IF_GREATER: operator.gt,
    Replace.IF_LESS: operator.lt,
    Replace.IF_DIFFERENT: operator.ne,
    Replace.ALWAYS: lambda source, target: True,
    Replace.NEVER: lambda source, target: False,
}


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(2)


def reference_merge(
    target: list[tuple], source: list[tuple], rule: MergeRule
) -> list[tuple]:
    def get_version(row: tuple) -> int:
        return -1 if row[1] is None else row[1]

    latest_by_key = {
        row[0]: row
        for row in sorted(source, key=lambda row: (get_version(row), row[2]))
    }
    matched_keys = {
        row[0] for row in target if row[0] is not None or rule.nulls_match
    } & latest_by_key.keys()
    result = [row for key, row in latest_by_key.items() if key not in matched_keys]
    for row in target:
        candidate = latest_by_key[row[0]] if row[0] in matched_keys else row
        result.append(
            candidate
            if COMPARISONS[rule.replace](get_version(candidate), get_version(row))
            else row
        )
    return in_order(result)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("replace", Replace)
def test_upsert_matches_reference_merge_on_random_batches(
    frame, table, replace, nulls_match
):
    rng = Random(3)
    keys = [None, "", "a", "A", "é", *"bcdefghijk"]
    versions = [None, 0, 1, 2, 3]

    def make_batch() -> list[tuple]:
        return [(rng.choice(keys), rng.choice(versions), str(n)) for n in range(16)]

    rule = MergeRule(("key",), ("version",), replace, nulls_match=nulls_match)
    expected = make_batch()
    table.replace(frame(*expected))
    for source_rows in (make_batch(), make_batch()):
        upsert(table, frame(*source_rows), rule)
        expected = reference_merge(expected, source_rows, rule)
        assert collect_sorted_rows(table.read()) == expected


def test_merge_result_counts_distinct_source_keys(frame, table):
    assert upsert(
        table, frame(("a", 1, "old"), ("b", 5, "old")), BY_VERSION
    ) == MergeResult(2)
    source_df = frame(
        ("a", 2, "x"), ("a", 3, "x"), ("b", 5, "x"), ("c", 1, "x"), ("d", 1, "x")
    )
    assert upsert(table, source_df, BY_VERSION) == MergeResult(
        inserted=2, updated=1, ignored=1
    )


def test_replayed_or_empty_batch_is_noop(frame, table):
    source_df = frame(("a", 1, "x"))
    upsert(table, source_df, BY_VERSION)
    contents_before = table.contents()
    for batch_df in (source_df, frame(), source_df.where("false")):
        assert not upsert(table, batch_df, BY_VERSION)
    assert table.contents() == contents_before
    assert table.unused_files() == []


def test_rewrites_only_files_with_updated_rows(spark, table):
    table.replace(
        spark.range(0, 40, numPartitions=4).selectExpr("id AS key", "1 AS version")
    )
    files_before = set(table.contents().files())
    source_df = spark.createDataFrame(
        [(3, 2), (15, 1), (99, 1)], "key int, version int"
    )
    upsert(table, source_df, BY_VERSION)
    assert len(files_before - set(table.contents().files())) == 1
    assert collect_sorted_rows(table.read()) == [
        (key, 2 if key == 3 else 1) for key in [*range(40), 99]
    ]


def test_preserves_duplicate_target_rows_for_hot_key(spark, frame, table):
    columns = ["'hot' AS key", "if(id < 2, 9, 1) AS version", "'old' AS value"]
    table.replace(spark.range(25_003).selectExpr(*columns))
    upsert(table, frame(("hot", 2, "new")), BY_VERSION)
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 25_001),
        ("old", 2),
    ]


def test_unchanged_rows_stay_clustered_after_shuffle(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    table.replace(
        spark.range(0, 400, numPartitions=4).selectExpr("id AS key", "id AS version")
    )
    upsert(
        table,
        spark.range(0, 400, 10).selectExpr("id AS key", "999 AS version"),
        BY_VERSION,
    )

    result_df = table.read()
    assert collect_sorted_rows(result_df) == [
        (key, key if key % 10 else 999) for key in range(400)
    ]
    by_file = result_df.where("version < 999").groupBy("_metadata.file_name")
    ranges = collect_sorted_rows(
        by_file.agg(F.min("version"), F.max("version")).drop("file_name")
    )
    assert len(ranges) == 4
    assert all(prev[1] < curr[0] for prev, curr in zip(ranges, ranges[1:]))


def test_large_update_shuffles_target_keys_but_not_unchanged_rows(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    table.replace(
        spark.range(0, 20_000, numPartitions=4).selectExpr("id AS key", "1 AS version")
    )
    source_df = spark.range(0, 20_000, 11).selectExpr("id AS key", "id % 5 AS version")
    assert (
        count_rows_shuffled(spark, lambda: upsert(table, source_df, BY_VERSION))
        < 30_000
    )
    expected = [(key, 1 if key % 11 else max(key % 5, 1)) for key in range(20_000)]
    assert collect_sorted_rows(table.read()) == expected


def test_large_update_replaces_all_duplicates_of_matched_keys(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    table.replace(spark.range(400).selectExpr("id % 200 AS key", "1 AS version"))
    upsert(
        table,
        spark.range(0, 200, 2).selectExpr("id AS key", "2 AS version"),
        BY_VERSION,
    )
    assert collect_sorted_rows(table.read()) == [
        (n // 2, 2 - n // 2 % 2) for n in range(400)
    ]


def test_on_update_reads_target_values_and_on_insert_transforms_new_rows(frame, table):
    rule = MergeRule(
        ("key",), ("version",), on_update={"value": "stored.value || source.value"}
    )
    table.replace(frame(("a", 1, "x")))
    source_df = frame(("a", 2, "y"), ("b", 1, "y"))
    upsert(
        table,
        source_df,
        rule,
        on_insert=lambda df: df.withColumn("value", F.lit("first")),
    )
    assert collect_sorted_rows(table.read()) == [("a", 2, "xy"), ("b", 1, "first")]


def test_on_update_rejects_duplicate_target_keys(frame, table):
    rule = MergeRule(("key",), ("version",), on_update={"value": "stored.value"})
    table.replace(frame(("a", 1, "x"), ("a", 1, "y")))
    with pytest.raises(ValueError, match="holds a key twice"):
        upsert(table, frame(("a", 2, "z")), rule)
    assert collect_sorted_rows(table.read()) == [("a", 1, "x"), ("a", 1, "y")]


def test_matches_keys_with_invalid_utf8(spark, table):
    for version in (1, 2):
        source_df = spark.sql(
            f"SELECT CAST(X'FF' AS STRING) AS key, {version} AS version"
        )
        upsert(table, source_df, BY_VERSION)
    assert collect_sorted_rows(table.read(), "version") == [(2,)]


def test_supports_column_names_with_dots_and_spaces(spark, table):
    rule = MergeRule(("the.key",), ("seq no",))
    for version in (1, 2):
        upsert(
            table, spark.createDataFrame([("a", version)], ["the.key", "seq no"]), rule
        )
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_interrupted_merge_leaves_table_unchanged_until_retried(frame, table):
    table.replace(frame(("a", 1, "old")))
    source_df = frame(("a", 2, "new"), ("b", 2, "new"))
    with stopped_after(MergeTable, "draft"):
        upsert(table, source_df, BY_VERSION)
    assert collect_sorted_rows(table.read()) == [("a", 1, "old")]
    upsert(table, source_df, BY_VERSION)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)


def test_merge_rule_requires_key_and_sequence_columns():
    with pytest.raises(ValueError, match="key column"):
        MergeRule((), ("version",))
    with pytest.raises(ValueError, match="sequence columns"):
        MergeRule(("key",))
