import math
import sys
from random import Random

from pyspark.sql import functions as F

from starloom.functions.exact_sums import (
    shared_exponent,
    from_fixed_point,
    to_fixed_point,
)
from tests.support import evaluate


def test_finite_doubles_round_trip_through_fixed_point(spark):
    rng = Random(2)
    values = [None, 0.0, 0.1, -58.66, 5e-324, sys.float_info.min, -sys.float_info.max]
    values += [math.ldexp(rng.uniform(-1, 1), power) for power in range(-1074, 1024)]
    values += [
        math.nextafter(2.0**power, direction)
        for power in range(-64, 65)
        for direction in (0, 1e99)
    ]
    exponent = shared_exponent(F.col("value"))
    round_trip = from_fixed_point(to_fixed_point(F.col("value"), exponent), exponent)
    assert evaluate(spark, round_trip, values, "double") == values
