"""Fixed-point encoding of doubles, so values can be subtracted from a sum without rounding error.

A finite double is exactly ``mantissa * 2 ** exponent``. Values of similar magnitude share an
exponent, so their integer mantissas can be summed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double has 53 bits of precision, so mantissas still fit in a bigint with 8-bit magnitude buckets.
_PRECISION_BITS = 53
_EXPONENT_STEP_BITS = 8
_MIN_EXPONENT = -1074


def shared_exponent(value: Column) -> Column:
    """Return the exponent for the value's magnitude bucket. Only null input returns null."""
    magnitude = (
        F.floor(F.log2(F.abs(value)) / _EXPONENT_STEP_BITS) * _EXPONENT_STEP_BITS
    )
    return F.when(
        value.isNotNull(), F.greatest(magnitude - _PRECISION_BITS, F.lit(_MIN_EXPONENT))
    )


def to_fixed_point(value: Column, exponent: Column) -> Column:
    """Convert a double to an integer mantissa, in a type wide enough to sum without overflow."""
    return (value / F.pow(F.lit(2), exponent)).cast("bigint").cast("decimal(38,0)")


def from_fixed_point(mantissa: Column, exponent: Column) -> Column:
    """Convert a fixed-point value to the nearest double."""
    return mantissa.cast("double") * F.pow(F.lit(2), exponent)
