from pathlib import Path

import pytest

from starloom import AppendTable, MergeTable
from tests.compare import collect_sorted_rows


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder)
    assert table.append(spark.range(2), batch=0)
    assert not table.append(spark.range(5), batch=0)
    assert table.append(spark.range(1), batch=1)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(table.read_batches([1])) == [(0,)]


def test_append_rejects_batch_with_missing_columns(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(1), batch=0)
    with pytest.raises(ValueError, match="lack the columns id:bigint"):
        table.append(spark.range(1).toDF("other"), batch=1)
    assert collect_sorted_rows(table.read()) == [(0,)]


@pytest.mark.parametrize("kind", [AppendTable, MergeTable])
def test_uncommitted_files_are_hidden_from_readers_and_listed_as_unused(
    spark, folder, kind
):
    table = kind(folder)
    table.create(spark.range(0).schema)
    table.draft(spark.range(3))
    assert collect_sorted_rows(table.read()) == []
    assert spark.read.parquet(*table.unused_files()).count() == 3


@pytest.mark.parametrize("kind", [AppendTable, MergeTable])
def test_reading_missing_table_raises(folder, kind):
    assert not kind(folder).exists()
    with pytest.raises(FileNotFoundError, match="there is no table"):
        kind(folder).read()


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


def test_conflicting_commit_fails(spark, table):
    table.replace(spark.range(1))
    base_snapshot = table.contents()
    table.swap(base_snapshot, [], table.draft(spark.range(1, 2)))
    with pytest.raises(FileExistsError):
        table.swap(base_snapshot, [], table.draft(spark.range(2, 3)))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_deleting_unused_files_preserves_table_data(spark, table):
    table.replace(spark.range(0, 3, numPartitions=3))
    for new_id in (10, 11):
        base_snapshot = table.contents()
        oldest_file = min(
            base_snapshot.files(), key=lambda file: base_snapshot.read([file]).first()
        )
        table.swap(
            base_snapshot,
            [oldest_file],
            table.draft(spark.range(new_id, new_id + 1, numPartitions=1)),
        )
    table.draft(spark.range(0, 1, numPartitions=1))

    assert len(table.unused_files()) == 3
    for file in table.unused_files():
        Path(file).unlink()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.as_sql()))
        == [(2,), (10,), (11,)]
    )


def test_table_path_supports_spaces_commas_and_brackets(spark, folder):
    table = MergeTable(folder / "sales, [2024] 100%")
    table.replace(spark.range(0, 2, numPartitions=2))
    snapshot = table.contents()
    assert collect_sorted_rows(snapshot.read(snapshot.files())) == [(0,), (1,)]


def test_discard_superseded_only_deletes_folders_written_by_same_instance(spark, table):
    MergeTable(table.path).replace(spark.range(1))
    previous_run_files = [str(table.path / file) for file in table.contents().files()]
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))
    table.discard_superseded()
    assert table.unused_files() == previous_run_files
    assert table.read().count() == 3


def test_table_uses_less_disk_space_than_default_parquet(spark, table, tmp_path):
    def get_parquet_size(dir_name: str) -> int:
        return sum(
            file.stat().st_size for file in (tmp_path / dir_name).rglob("*.parquet")
        )

    df = spark.range(50_000).selectExpr(
        "format_string('B%09d', id) AS id", "id * 7 AS key"
    )
    df.write.parquet(str(tmp_path / "plain"))
    table.replace(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert 0 < get_parquet_size("table") < 0.7 * get_parquet_size("plain")
