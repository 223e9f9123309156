import math
from random import Random

import pytest

from starloom import MergeTable
from starloom.streaming.totals import TotalsSpec, maintain_totals
from tests.compare import collect_sorted_rows
from tests.support import StreamSource, stopped_after

SPEC = TotalsSpec(
    ("key",), ("version",), ("shop",), "amount", count_as="sales", sum_as="revenue"
)


@pytest.fixture
def feed(folder):
    return StreamSource(
        folder / "feed", "key int, version int, shop string, amount double"
    )


@pytest.fixture
def follow(folder, table):
    def update_and_collect_totals(stream) -> list[tuple]:
        maintain_totals(stream, MergeTable(folder / "current"), table, SPEC)
        return collect_sorted_rows(table.read(), *SPEC.columns)

    return update_and_collect_totals


def test_totals_match_full_recompute_after_every_batch(feed, follow):
    rng = Random(8)
    amounts = [None, 0.0, 0.1, 19.99, -19.99, 1234.56]
    rows = [
        (rng.randrange(25), version, rng.choice([None, *"abc"]), rng.choice(amounts))
        for version in range(80)
    ]
    sent_rows = []
    for _ in range(4):
        batch = rng.choices(rows, k=30)
        sent_rows += batch
        amounts_by_shop = {}
        for _, _, shop, amount in {
            row[0]: row for row in sorted(set(sent_rows))
        }.values():
            amounts_by_shop.setdefault(shop, []).append(amount)
        totals = follow(feed.send(batch))
        assert [shop for shop, _, _ in totals] == sorted(
            amounts_by_shop, key=lambda shop: shop or "z"
        )
        for shop, sales, revenue in totals:
            non_null_amounts = [
                amount for amount in amounts_by_shop[shop] if amount is not None
            ]
            assert sales == len(amounts_by_shop[shop])
            assert revenue == (
                pytest.approx(math.fsum(non_null_amounts), rel=1e-15)
                if non_null_amounts
                else None
            )


def test_update_retracts_previous_amount_without_rounding_error(feed, follow):
    initial_rows = [
        (1, 1, "a", 0.1),
        (2, 1, "a", 1e300),
        (3, 1, "a", 0.7),
        (4, 1, "b", 5.0),
    ]
    follow(feed.send([*initial_rows, (5, 1, "c", 5.0), (6, 1, "c", None)]))
    updates = [(key, 2, "d", 1.0) for key in (2, 3, 4, 5)]
    assert follow(feed.send(updates)) == [("a", 1, 0.1), ("c", 1, None), ("d", 4, 4.0)]


@pytest.mark.parametrize("step", ["draft", "replace", "swap"])
def test_batch_is_counted_exactly_once_after_crash(feed, follow, step):
    follow(feed.send([(1, 1, "a", 1.0), (2, 1, "a", 2.0)]))
    stream = feed.send([(1, 2, "b", 4.0)])
    with stopped_after(MergeTable, step):
        follow(stream)
    assert follow(stream) == [("a", 1, 2.0), ("b", 1, 4.0)]
