"""Tests for bronze ingestion from files on disk. Ragged and malformed lines are synthetic."""

import gzip
import json
import os
from datetime import datetime

import pytest

from starloom import AppendTable, ProgressLost, SourceSpec
from starloom.plans.bronze import audit_loaded_files, read_frozen_schema, ingest
from tests.compare import collect_sorted_rows
from tests.support import stopped_after

DECLARED_SPEC = SourceSpec("sales", ("id", "amount"))
INFERRED_SPEC = SourceSpec("sales")


@pytest.fixture
def land(tmp_path):
    def write_file(name: str, text: str):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        return path

    return write_file


@pytest.fixture
def bronze(folder):
    return AppendTable(folder / "bronze")


@pytest.fixture
def load(folder, bronze):
    return lambda source=DECLARED_SPEC, run=None: ingest(
        folder / "landing", bronze, source, run
    )


def collect_records(bronze: AppendTable) -> list[tuple]:
    rows = bronze.read().orderBy("line_id").collect()
    return [(row.id, row.amount, json.loads(row.rescued_data or "{}")) for row in rows]


def test_maps_fields_by_header_and_rescues_unmatched_fields(land, load, bronze):
    land("a.csv", 'id,amount\n1, 5 \n\n  \n2\n3,"7,5",,"say ""hi"""\n,\nid,amount')
    land("b.csv", '\ufeff"Amount",note,id\r\n9,,4\r\n')
    land("c.csv", "id,,id\n5,x,y\n")
    load()
    assert collect_records(bronze) == [
        ("1", " 5 ", {}),
        ("2", None, {}),
        ("3", "7,5", {"_c3": 'say "hi"'}),
        (None, None, {}),
        ("id", "amount", {}),
        ("4", None, {"Amount": "9"}),
        ("5", None, {"_c1": "x", "_c2": "y"}),
    ]


def test_ingests_each_file_once_regardless_of_age(spark, land, load, bronze):
    land("a.csv", "id,amount\n1,5\n")
    load(run=1)
    os.utime(land("b.csv", "id,amount,note\n2,,x\n2,,\n"), (0, 86_400))
    load(run=2)
    load(run=3)
    audit_df = audit_loaded_files(spark, {"sales": bronze}).drop("source_file")
    assert collect_sorted_rows(audit_df) == [
        ("sales", 1, 1, 2, 0),
        ("sales", 2, 2, 2, 1),
    ]
    assert collect_sorted_rows(bronze.read().where("id = '2'"), "landed_at")[0] == (
        datetime(1970, 1, 2),
    )


def test_inferred_schema_is_frozen_after_first_nonempty_files(land, load, bronze):
    land("nothing.csv", "")
    load(INFERRED_SPEC)
    assert read_frozen_schema(bronze) is None
    land("a.csv", "id\n1\n")
    land("b.csv", "amount,ID,line_id\n")
    load(INFERRED_SPEC)
    land("c.csv", "late,id\nx,2\n")
    load(SourceSpec("sales", ("late",)))
    expected_schema = {
        "id": "id",
        "amount": "amount",
        "ID": "ID_2",
        "line_id": "line_id_2",
    }
    assert read_frozen_schema(bronze) == expected_schema
    assert collect_records(bronze) == [("1", None, {}), ("2", None, {"late": "x"})]


def test_declared_schema_without_files_creates_empty_table(load, bronze):
    load()
    assert collect_records(bronze) == []


def test_supports_gzip_nested_directories_and_special_characters_in_file_names(
    land, load, bronze
):
    land("2024/a.csv.gz", "amount,id\n5,1\n")
    land("b [copy] 100%.csv", "id,amount\n2,6\n")
    load()
    assert collect_records(bronze) == [("1", "5", {}), ("2", "6", {})]


def test_files_split_across_tasks_preserve_headers_and_row_order(
    land, load, bronze, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    land("a.csv", "id,amount\n" + "".join(f"{n},a\n" for n in range(1000)))
    land("b.csv", "amount,id\n" + "".join(f"b,{n}\n" for n in range(1000)))
    load()
    assert len(bronze.read().inputFiles()) > 8
    assert collect_records(bronze) == [
        (str(n), file, {}) for file in "ab" for n in range(1000)
    ]


def test_line_ids_continue_across_batches(land, load, bronze):
    for index in range(3):
        os.utime(land(f"{index}.csv", f"id\n{index}\n{index}\n"), (0, index + 1))
    load(SourceSpec("sales", ("id",), max_batch_files=1))
    assert bronze.version() == 3
    assert collect_sorted_rows(bronze.read(), "line_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("step", ["draft", "publish"])
def test_ingests_exactly_once_after_interrupted_run(land, load, bronze, step):
    land("a.csv", "id\n1\n")
    with stopped_after(AppendTable, step):
        load()
    land("b.csv", "id\n2\n")
    load()
    assert collect_sorted_rows(bronze.read(), "line_id", "id") == [(1, "1"), (3, "2")]


@pytest.mark.parametrize("max_batch_files", [1, None])
def test_batch_size_does_not_affect_schema_or_values(
    land, load, bronze, max_batch_files
):
    os.utime(land("a.csv", "id\n1\n"), (0, 1))
    os.utime(land("b.csv", "id,amount\n2,5\n"), (0, 2))
    load(SourceSpec("sales", max_batch_files=max_batch_files))
    assert read_frozen_schema(bronze) == {"id": "id", "amount": "amount"}
    assert collect_records(bronze) == [("1", None, {}), ("2", "5", {})]


def test_line_ids_follow_file_order_across_tasks(land, load, bronze, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for index in range(40):
        land(f"{index:02}.csv", f"id\n{index}\n{index}\n")
    load()
    expected = [
        (3 * index + line, str(index)) for index in range(40) for line in (1, 2)
    ]
    assert collect_sorted_rows(bronze.read(), "line_id", "id") == expected


def test_rejects_missing_or_mismatched_checkpoint(land, load, bronze, folder):
    land("a.csv", "id\n1\n")
    other_table = AppendTable(folder / "other")
    original_checkpoint = bronze.checkpoint
    ingest(folder / "landing", other_table, DECLARED_SPEC)
    load()
    land("b.csv", "id\n2\n")
    for checkpoint in (folder / "fresh", other_table.checkpoint):
        bronze.checkpoint = checkpoint
        with pytest.raises(ProgressLost, match="full refresh"):
            load()
    bronze.checkpoint = original_checkpoint
    load()
    assert collect_sorted_rows(bronze.read(), "id") == [("1",), ("2",)]
