"""Check that stateful streams read about as many rows in their twentieth micro-batch as in their fifth."""

from collections import Counter
from datetime import timedelta

from starloom import MergeTable
from starloom.streaming.dedup import append_deduplicated
from starloom.streaming.totals import TotalsSpec, maintain_totals
from starloom.streaming.waiting import WaitSpec, wait_for_members
from tests.compare import collect_sorted_rows
from tests.support import StreamSource, day, count_rows_read

EARLY, BATCHES, ROWS, REPEATED = 5, 20, 300, 10


def batch_keys(batch_id: int) -> range:
    """Return the batch's new keys plus the last few keys of the previous batch."""
    return range(max(batch_id * ROWS - REPEATED, 0), (batch_id + 1) * ROWS)


def growth_in_rows_read(spark, feed: StreamSource, make_row, process_stream) -> int:
    """Return how many more rows the last batch reads than an early batch of the same size."""

    def count_last_batch_reads(batch_ids: range) -> int:
        for batch_id in batch_ids[:-1]:
            feed.send([make_row(key, batch_id) for key in batch_keys(batch_id)])
        process_stream(feed.table.read_stream(max_batch_bytes=1))
        stream = feed.send(
            [make_row(key, batch_ids[-1]) for key in batch_keys(batch_ids[-1])]
        )
        return count_rows_read(spark, lambda: process_stream(stream))

    early_reads, late_reads = map(
        count_last_batch_reads, [range(EARLY), range(EARLY, BATCHES)]
    )
    assert early_reads >= ROWS
    return late_reads - early_reads


def test_running_totals_do_not_rescan_history(spark, folder, table):
    spec = TotalsSpec(("key",), ("version",), ("shop",), "amount", "sales", "revenue")
    growth = growth_in_rows_read(
        spark,
        StreamSource(folder / "feed", "key int, version int, shop int, amount double"),
        lambda key, batch_id: (key, batch_id, batch_id % 3, 1.0),
        lambda stream: maintain_totals(
            stream, MergeTable(folder / "current"), table, spec
        ),
    )
    assert growth < ROWS
    shop_by_key = {
        key: batch_id % 3 for batch_id in range(BATCHES) for key in batch_keys(batch_id)
    }
    assert dict(collect_sorted_rows(table.read(), "shop", "sales")) == Counter(
        shop_by_key.values()
    )


def test_deduplication_does_not_rescan_history(spark, folder, table):
    growth = growth_in_rows_read(
        spark,
        StreamSource(folder / "feed", "key int, value string"),
        lambda key, _: (key, "value"),
        lambda stream: append_deduplicated(stream, table),
    )
    assert growth < ROWS
    assert table.read().count() == BATCHES * ROWS


def test_wait_for_members_does_not_rescan_old_expired_rows(spark, folder, table):
    spec = WaitSpec("line", "member", "time", patience=timedelta(hours=1))

    def process_stream(stream):
        member_stream = stream.where("member >= 0")
        wait_for_members(
            stream, member_stream, MergeTable(folder / "arrivals"), table, spec
        )

    growth = growth_in_rows_read(
        spark,
        StreamSource(folder / "feed", "line int, member int, time timestamp_ntz"),
        lambda key, _: (key, -1 if key % ROWS else key, day(key // ROWS + 1)),
        process_stream,
    )
    assert growth < ROWS
    expected = {
        "expired": (BATCHES - 1) * (ROWS - 1),
        "ready": BATCHES,
        "waiting": ROWS - 1,
    }
    assert (
        dict(collect_sorted_rows(table.read().groupBy("outcome").count())) == expected
    )
