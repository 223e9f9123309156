"""Predictive models trained on the first three quarters and evaluated on the fourth."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.lookup import join_lookup
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics
from starloom.ticketing.model import ATTRIBUTES
from starloom.ticketing.snapshot import Snapshot

FOURTH_QUARTER = date(2024, 10, 1)
QUARTER = timedelta(days=92)

# Smoothing weight, in bookings, that shrinks a location's target encoding towards the global mean.
_PRIOR_BOOKINGS = 3
_LOCATION_COLUMNS = ("city_pair", "origin", "destination")
_CATEGORICAL_COLUMNS = ("airline", "lead_band", "flight_month", "flight_weekday")
# Few enough hashed features for least squares to be solved exactly, in one pass.
_NUM_FARE_FEATURES = 512


def fare_estimate_model(
    spark: SparkSession, folder: str, cutoff: date = FOURTH_QUARTER
) -> DataFrame:
    """Predict the fare of every booking on or after ``cutoff``, training on earlier bookings.

    Fits a ridge regression of log fare on airline, lead time, seasonality and target-encoded
    route and airports. Predictions are clipped to the range of the training fares.
    """
    snapshot = Snapshot(spark, folder)
    scratch = create_scratch_folder(spark)
    bookings_df = snapshot.current("bookings", "flight_id", "amount", "booking_date")
    is_before_cutoff = F.col("booking_date") < F.lit(cutoff)
    log_fare = F.when(is_before_cutoff & (F.col("amount") > 0), F.log("amount"))
    sales_df, label_stats = stage_with_metrics(
        snapshot.with_flight(bookings_df, *ATTRIBUTES["flights"], how="inner").drop(
            "flight_id"
        ),
        scratch,
        least=F.min(log_fare),
        mean=F.avg(log_fare),
        greatest=F.max(log_fare),
    )
    sales_df = _with_categorical_features(sales_df)
    test_df = sales_df.where(~is_before_cutoff)
    if label_stats["least"] == label_stats["greatest"]:
        test_df = test_df.withColumn(
            "prediction", F.lit(label_stats["least"]).cast("double")
        )
    else:
        train_df = sales_df.withColumn("label", log_fare).dropna(subset=["label"])
        test_df = _with_predictions(test_df, train_df, label_stats["mean"], scratch)
    clipped_log_fare = F.least(
        F.greatest("prediction", F.lit(label_stats["least"])),
        F.lit(label_stats["greatest"]),
    )
    return test_df.select(
        "booking_id", "amount", F.exp(clipped_log_fare).alias("predicted_amount")
    )


def repeat_booking_model(
    spark: SparkSession, folder: str, cutoff: date = FOURTH_QUARTER
) -> DataFrame:
    """Predict each passenger's probability of booking again in the quarter starting at ``cutoff``.

    Trains a logistic regression with the cutoff moved back one quarter, where labels are known.
    ``booked_again`` is the actual outcome and is never used for scoring.
    """
    train_cutoff = cutoff - QUARTER
    bookings_df = Snapshot(spark, folder).current(
        "bookings", "passenger_id", "booking_date"
    )
    passengers_df = bookings_df.groupBy("passenger_id").agg(
        _count_bookings_between(None, cutoff).alias("history_bookings"),
        _recency_frequency_features(cutoff).alias("habits"),
        (_count_bookings_between(cutoff, cutoff + QUARTER) > 0).alias("booked_again"),
        _recency_frequency_features(train_cutoff).alias("earlier_habits"),
        (_count_bookings_between(train_cutoff, cutoff) > 0).alias("returned"),
    )
    is_train_example = F.isnotnull("earlier_habits")
    passengers_df, counts = stage_with_metrics(
        passengers_df.where(F.col("history_bookings") > 0),
        create_scratch_folder(spark),
        examples=F.count_if(is_train_example),
        returned=F.count_if(is_train_example & F.col("returned")),
    )
    if counts["returned"] in (0, counts["examples"]):
        # With only one class, fall back to the base rate; Laplace smoothing avoids scores of 0 and 1.
        score = F.lit((counts["returned"] + 1) / (counts["examples"] + 2))
    else:
        train_df = passengers_df.where(is_train_example).select(
            array_to_vector(F.col("earlier_habits")).alias("features"),
            F.col("returned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.05).fit(train_df)
        terms = (
            F.col("habits")[index] * weight
            for index, weight in enumerate(model.coefficients)
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    scored_df = passengers_df.withColumn("score", score)
    return scored_df.select("passenger_id", "history_bookings", "booked_again", "score")


def _with_predictions(
    test_df: DataFrame, train_df: DataFrame, mean_log_fare: float, scratch: StoragePath
) -> DataFrame:
    # Aggregate rows with identical features into one weighted example to shrink the training set.
    examples_df = train_df.groupBy(*_CATEGORICAL_COLUMNS, "origin", "destination").agg(
        F.avg("label").alias("label"), F.count("*").alias("sales")
    )
    examples_df = _with_city_pair(stage(examples_df, scratch))
    encodings_df = stage(_target_encode_locations(examples_df, mean_log_fare), scratch)
    regression = LinearRegression(weightCol="sales", solver="normal", regParam=1e-3)
    model = regression.fit(_with_fare_features(examples_df, encodings_df))
    return model.transform(_with_fare_features(_with_city_pair(test_df), encodings_df))


def _with_categorical_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "lead_band": F.floor(
                3 * F.log1p(F.datediff("flight_date", "booking_date"))
            ),
            "flight_month": F.month("flight_date"),
            "flight_weekday": F.weekday("flight_date"),
        }
    )


def _with_city_pair(df: DataFrame) -> DataFrame:
    """Add an undirected ``city_pair`` key, since fares are similar in both directions of a route."""
    endpoints = F.array(
        F.least("origin", "destination"), F.greatest("origin", "destination")
    )
    return df.withColumn("city_pair", endpoints.cast("string"))


def _target_encode_locations(examples_df: DataFrame, mean_log_fare: float) -> DataFrame:
    """Compute smoothed target encodings for locations, which are too numerous to one-hot encode."""
    residual_sum = F.sum((F.col("label") - mean_log_fare) * F.col("sales"))
    return (
        examples_df.unpivot(
            ["label", "sales"], list(_LOCATION_COLUMNS), "kind", "place"
        )
        .groupBy("kind", "place")
        .agg((residual_sum / (F.sum("sales") + _PRIOR_BOOKINGS)).alias("level"))
    )


def _with_fare_features(df: DataFrame, encodings_df: DataFrame) -> DataFrame:
    source_df = df
    for column in _LOCATION_COLUMNS:
        lookup_df = encodings_df.where(F.col("kind") == column)
        df = join_lookup(
            df,
            lookup_df,
            {column: "place"},
            {f"{column}_level": "level"},
            origin=source_df,
        )

    df = df.fillna(0.0, ["origin_level", "destination_level"])
    mean_airport_encoding = (F.col("origin_level") + F.col("destination_level")) / 2
    df = df.withColumn(
        "city_pair_level", F.coalesce("city_pair_level", mean_airport_encoding)
    )
    hasher = FeatureHasher(
        inputCols=[
            *_CATEGORICAL_COLUMNS,
            *[f"{column}_level" for column in _LOCATION_COLUMNS],
        ],
        categoricalCols=list(_CATEGORICAL_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_FARE_FEATURES,
    )
    return hasher.transform(df)


def _count_bookings_between(start: date | None, end: date) -> Column:
    booking_date = F.col("booking_date")
    return F.count_if(
        (booking_date < end)
        if start is None
        else (booking_date >= start) & (booking_date < end)
    )


def _recency_frequency_features(end: date) -> Column:
    """Build frequency and recency features from bookings before ``end``; null if there are none."""
    booking_date = F.col("booking_date")
    recency_days = F.datediff(
        F.lit(end), F.max(F.when(booking_date < end, booking_date))
    )
    features = [
        _count_bookings_between(None, end),
        _count_bookings_between(end - QUARTER, end),
        recency_days,
    ]
    return F.when(recency_days.isNotNull(), F.array(*map(F.log1p, features)))
