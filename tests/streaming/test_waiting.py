from datetime import timedelta

import pytest

from starloom import MergeTable
from starloom.streaming.waiting import WaitSpec, expire_waiting, wait_for_members
from tests.compare import collect_sorted_rows
from tests.support import StreamSource, day, stopped_after

SPEC = WaitSpec("line", "member", "time", patience=timedelta(days=7))
TICK = timedelta(microseconds=1)


@pytest.fixture
def send(folder, table):
    fact_source = StreamSource(
        folder / "rows", "line int, member string, time timestamp_ntz"
    )
    member_source = StreamSource(
        folder / "members", "member string, time timestamp_ntz"
    )

    def send_and_collect_outcomes(
        new_facts: list[tuple], new_members: list[tuple]
    ) -> list[tuple]:
        streams = fact_source.send(new_facts), member_source.send(new_members)
        wait_for_members(*streams, MergeTable(folder / "arrivals"), table, SPEC)
        return [
            row[1:]
            for row in collect_sorted_rows(
                table.read(), "line", "outcome", "released_at"
            )
        ]

    return send_and_collect_outcomes


def test_facts_wait_until_dimension_member_arrives_or_timeout_expires(send, table):
    facts = [
        (1, "early", day(2)),
        (2, "in time", day(2)),
        (3, "late", day(2)),
        (4, "never", day(5)),
    ]
    assert send(facts, [("early", day(2))]) == [
        ("ready", day(2)),
        *[("waiting", None)] * 3,
    ]
    expected = [
        ("ready", day(2)),
        ("waited", day(9)),
        ("expired", None),
        ("waiting", None),
    ]
    assert send(facts, [("in time", day(9)), ("late", day(9) + TICK)]) == expected
    expire_waiting(table, SPEC)
    assert collect_sorted_rows(table.read().where("line = 4"), "outcome") == [
        ("expired",)
    ]


def test_out_of_order_member_event_updates_outcome(send):
    assert send([(1, "a", day(5))], [("a", day(20))]) == [("expired", None)]
    assert send([], [("a", day(6))]) == [("waited", day(6))]
    with stopped_after(MergeTable, "swap"):
        send([], [("a", day(1))])
    assert send([], []) == [("ready", day(5))]
