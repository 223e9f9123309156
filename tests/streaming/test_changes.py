from starloom import MergeTable
from starloom.streaming.changes import apply_changes
from starloom.streaming.dedup import append_deduplicated
from tests.compare import collect_sorted_rows
from tests.support import StreamSource, stopped_after


def test_apply_changes_ignores_stale_and_duplicate_records(folder, table):
    feed = StreamSource(folder / "feed", "key string, version int, batch int")
    batches = [[("a", 5)], [("a", 1), ("b", 1)], [("b", 9)], [("a", 5)]]
    for batch_id, rows in enumerate(batches, 1):
        stream = feed.send([(*row, batch_id) for row in rows])
        apply_changes(stream, table, ["key"], ["version"], audit_by="batch")
    assert table.read().columns == ["key", "version", "inserted_by", "times_written"]
    assert collect_sorted_rows(table.read()) == [("a", 5, 1, 1), ("b", 9, 2, 2)]


def test_deduplication_stores_each_record_once_after_crash(folder, table):
    feed = StreamSource(folder / "feed", "one string, other string")
    stream = feed.send([("a", None), ("a", None), (None, None)])
    with stopped_after(MergeTable, "swap"):
        append_deduplicated(stream, table)
    files_before = set(table.contents().files())

    # Spark's hash skips nulls, so (None, "a") collides with the stored ("a", None).
    append_deduplicated(
        feed.send([("a", None), (None, "a"), ("A", None), (None, None)]), table
    )
    records = collect_sorted_rows(table.read(), "one", "other")
    assert records == [("A", None), ("a", None), (None, "a"), (None, None)]
    assert files_before < set(table.contents().files())
