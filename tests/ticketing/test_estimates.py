"""Check that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloom.ticketing.expected import with_shared_ctes
from starloom.ticketing.model import COLUMNS
from starloom.ticketing.monitoring import estimates
from tests.compare import connect_duckdb, in_order, collect_sorted_rows


@pytest.fixture(params=["large", "odd", "empty"])
def snapshot(request, samples, snapshots):
    return str(snapshots.get(request.param, samples / "sf0.1"))


@pytest.fixture
def exact(snapshot):
    with connect_duckdb(snapshot) as connection:
        yield lambda query: connection.sql(with_shared_ctes(query)).fetchall()


def assert_rows_match_with_approx_last_column(
    actual: list[tuple], expected: list[tuple]
) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.03, abs=1
    )


def test_column_profile(spark, snapshot, exact):
    profile = """SELECT '{0}', '{1}', count(*), count(*) - count({1}),
                        count(*) FILTER (trim({1}, ' ') = ''), max(length({1})), count(DISTINCT {1})
                 FROM bronze_{0}"""
    columns = [(source, name) for source, names in COLUMNS.items() for name in names]
    expected = [exact(profile.format(*column))[0] for column in columns]
    actual = collect_sorted_rows(estimates.approx_column_profile(spark, snapshot))
    assert_rows_match_with_approx_last_column(actual, in_order(expected))


def test_distinct_passengers(spark, snapshot, exact):
    expected = exact(
        """SELECT airport_id, date_trunc('month', landed_at)::DATE AS month,
                  count(*), count(DISTINCT passenger_id)
           FROM valid_bookings WHERE airport_id IS NOT NULL GROUP BY airport_id, ROLLUP (month)"""
    )
    actual = collect_sorted_rows(estimates.approx_distinct_passengers(spark, snapshot))
    assert_rows_match_with_approx_last_column(actual, in_order(expected))


def test_passenger_sketches_merge_across_loads(spark):
    df = spark.range(100).selectExpr(
        "'A' airport_id", "id passenger_id", "now() landed_at"
    )
    sketches = [
        estimates.passenger_sketches(df.where(predicate))
        for predicate in ("id < 60", "id >= 40")
    ]
    overall_df = estimates.merge_passenger_estimates(
        sketches[0].union(sketches[1])
    ).where("isnull(landing_month)")
    assert collect_sorted_rows(overall_df) == [("A", None, 120, 100)]


def test_amount_quantiles(spark, snapshot, exact):
    query = """SELECT airline, list(amount ORDER BY amount) FROM current_bookings
                   LEFT JOIN current_flights USING (flight_id)
                   WHERE amount IS NOT NULL GROUP BY airline"""
    amounts_by_airline = dict(exact(query))
    actual = estimates.approx_amount_quantiles(spark, snapshot).collect()
    assert Counter(row.airline for row in actual) == Counter(amounts_by_airline.keys())
    for row in actual:
        amounts = amounts_by_airline[row.airline]
        count = row.bookings
        assert (count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.001) * count + 1
            assert bisect_right(amounts, row[name]) >= (quantile - 0.001) * count - 1


def test_hot_join_keys(spark, snapshot, exact):
    query = """SELECT name, value, count(*) FROM (
                       UNPIVOT bronze_bookings ON passenger_id, flight_id, airport_id
                   ) GROUP BY ALL"""
    exact_counts = {(column, value): count for column, value, count in exact(query)}
    [(total,)] = exact("SELECT count(*) FROM bronze_bookings")
    actual = {
        row[:2]: row
        for row in estimates.approx_hot_join_keys(spark, snapshot).collect()
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count * 100 >= total
    }
    for key, row in actual.items():
        assert row.total_rows == total
        assert exact_counts[key] <= row.approx_rows <= exact_counts[key] + 0.002 * total
        assert exact_counts[key] >= 0.008 * total
