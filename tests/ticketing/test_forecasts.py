"""Evaluate the models on the fourth quarter, which must be held out from training."""

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from starloom.ticketing.expected import with_shared_ctes
from starloom.ticketing.reports.forecasts import (
    fare_estimate_model,
    repeat_booking_model,
)
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows

SALES_FROM_CLAUSE = "FROM current_bookings JOIN current_flights USING (flight_id)"
FUTURE_SALES_SQL = (
    f"SELECT booking_id, amount {SALES_FROM_CLAUSE} WHERE booking_date >= '2024-10-01'"
)
MEAN_LOG_FARE_SQL = f"SELECT avg(ln(amount)) {SALES_FROM_CLAUSE} WHERE booking_date < '2024-10-01' AND amount > 0"
PASSENGERS_SQL = """
    SELECT passenger_id, count(*) FILTER (booking_date < '2024-10-01') AS history_bookings,
           bool_or(booking_date BETWEEN '2024-10-01' AND '2024-12-31') AS booked_again
    FROM current_bookings GROUP BY ALL HAVING history_bookings > 0"""


@pytest.fixture
def variant(samples, tmp_path):
    """Return a function that writes a variant of the smallest sample, with bookings from a query over it."""

    def write_variant(bookings_sql: str) -> str:
        queries = {"bookings": bookings_sql, "flights": "FROM bronze_flights"}
        with connect_duckdb(samples / "sf0.001") as connection:
            for table, query in queries.items():
                relation = connection.sql(with_shared_ctes(query))
                relation.write_parquet(str(tmp_path / f"bronze_{table}.parquet"))
        return str(tmp_path)

    return write_variant


def test_fare_model_beats_mean_baseline_by_25_percent_on_holdout(spark, samples):
    with connect_duckdb(samples / "sf0.01") as connection:
        [(mean_log_fare,)] = connection.sql(
            with_shared_ctes(MEAN_LOG_FARE_SQL)
        ).fetchall()
    sales = (
        fare_estimate_model(spark, str(samples / "sf0.01"))
        .where("amount > 0")
        .collect()
    )
    log_mae = fmean(
        abs(math.log(sale.predicted_amount / sale.amount)) for sale in sales
    )
    assert log_mae <= 0.75 * fmean(
        abs(mean_log_fare - math.log(sale.amount)) for sale in sales
    )


def test_repeat_booking_model_meets_auc_threshold_on_holdout(spark, samples):
    predictions = collect_sorted_rows(
        repeat_booking_model(spark, str(samples / "sf0.01")), "score", "booked_again"
    )
    negative_scores = [score for score, booked_again in predictions if not booked_again]
    pairwise_wins = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, booked_again in predictions
        if booked_again
    ]
    assert fmean(pairwise_wins) / len(negative_scores) >= 0.65


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
def test_predicts_finite_fare_for_every_holdout_sale(spark, snapshots, snapshot):
    snapshot_dir = snapshots[snapshot]
    predictions_df = fare_estimate_model(spark, str(snapshot_dir))
    assert_matches_sql(
        predictions_df.drop("predicted_amount"),
        with_shared_ctes(FUTURE_SALES_SQL),
        snapshot_dir,
    )
    assert all(
        0 < sale.predicted_amount < math.inf for sale in predictions_df.collect()
    )


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
def test_predicts_probability_for_every_passenger_with_history(
    spark, snapshots, snapshot
):
    predictions_df = repeat_booking_model(spark, str(snapshots[snapshot]))
    assert_matches_sql(
        predictions_df.drop("score"),
        with_shared_ctes(PASSENGERS_SQL),
        snapshots[snapshot],
    )
    assert all(0 <= passenger.score <= 1 for passenger in predictions_df.collect())


@pytest.mark.parametrize("model", [fare_estimate_model, repeat_booking_model])
def test_holdout_data_does_not_leak_into_predictions(spark, samples, variant, model):
    variant_dir = variant(
        f"""SELECT * REPLACE ('1' AS amount, 'other' || passenger_id AS passenger_id)
            FROM bronze_bookings SEMI JOIN ({FUTURE_SALES_SQL}) USING (booking_id)
            UNION ALL FROM bronze_bookings ANTI JOIN ({FUTURE_SALES_SQL}) USING (booking_id)"""
    )
    before, after = (
        {row[0]: row[-1] for row in model(spark, snapshot_dir).collect()}
        for snapshot_dir in (str(samples / "sf0.001"), variant_dir)
    )
    assert before
    assert after == pytest.approx(before, rel=1e-6)


def test_predicted_fare_is_null_without_training_data(spark, variant):
    holdout_only_dir = variant(
        "SELECT * REPLACE ('2024-11-01' AS booking_date) FROM bronze_bookings"
    )
    assert set(
        collect_sorted_rows(
            fare_estimate_model(spark, holdout_only_dir), "predicted_amount"
        )
    ) == {(None,)}
