from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starloom.functions.times import (
    epoch_micros,
    from_epoch_micros,
    hours_between,
    timestamp_literal,
)
from tests.support import evaluate

# The second timestamp does not exist in New York because it falls in a DST gap.
TIMES = [
    datetime(1899, 12, 31, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(9999, 1, 1),
]


def test_epoch_micros_round_trips_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    micros = epoch_micros(F.col("value"))
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in TIMES
    ]
    assert evaluate(spark, micros, TIMES, "timestamp_ntz") == expected
    assert evaluate(spark, from_epoch_micros(micros), TIMES, "timestamp_ntz") == TIMES


def test_hours_between_returns_fractional_hours_and_ignores_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    hours = hours_between(timestamp_literal(datetime(2024, 3, 10)), F.col("value"))
    assert evaluate(spark, hours, [datetime(2024, 3, 11, 0, 30)], "timestamp_ntz") == [
        24.5
    ]
