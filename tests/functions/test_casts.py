import re
from datetime import date
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starloom.functions.casts import is_unparseable, safe_cast, parse_date, parse_number
from starloom.operators.casting import cast_columns
from tests.compare import collect_sorted_rows
from tests.support import evaluate


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_number_accepts_decimal_strings(spark):
    texts = ["12", "-3.50", " 1.2E+02 ", "+.5", "7.", "1e-999"]
    assert evaluate(spark, parse_number(F.col("value")), texts) == [
        12,
        -3.5,
        120,
        0.5,
        7,
        0,
    ]


def test_parse_number_rejects_invalid_strings_even_if_spark_can_cast_them(spark):
    texts = [
        None,
        "",
        "12,50",
        "NaN",
        "inf",
        "1e999",
        "1.5d",
        "0x1p3",
        "\t3",
        "3\n",
        "١٢",
        ".",
    ]
    assert evaluate(spark, parse_number(F.col("value")), texts) == [None] * len(texts)


def test_parse_number_matches_decimal_regex_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.eE+- ", repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    ]
    assert evaluate(spark, parse_number(F.col("value")), texts) == expected


def test_parse_date_accepts_single_digits_leading_spaces_and_trailing_text(spark):
    texts = [
        "2024-01-05",
        "2024-1-5",
        "  2024-01-05",
        "2024-01-05 noon",
        "2024-01-05T99:99",
    ]
    assert evaluate(spark, parse_date(F.col("value")), texts) == [
        date(2024, 1, 5)
    ] * len(texts)


def test_parse_date_returns_null_for_invalid_and_partial_dates(spark):
    texts = [
        None,
        "",
        "2024",
        "2024-01",
        "2023-02-29",
        "31/12/2024",
        "2024-01-051",
        "+2024-01-05",
    ]
    assert evaluate(spark, parse_date(F.col("value")), texts) == [None] * len(texts)


def test_safe_cast_supports_other_sql_types(spark):
    assert evaluate(spark, safe_cast(F.col("value"), "int"), ["7", "x"]) == [7, None]


def test_blank_string_is_unparseable_but_null_is_not(spark):
    unparseable = is_unparseable(F.col("value"), "double")
    assert evaluate(spark, unparseable, [None, " ", "1"]) == [False, True, False]


def test_strict_cast_error_includes_column_and_value(spark):
    df = spark.createDataFrame([("1",), (None,), ("12,50",)], "amount string")
    assert collect_sorted_rows(cast_columns(df, {"amount": "double"})) == [
        (1.0,),
        (None,),
        (None,),
    ]
    with pytest.raises(
        SparkRuntimeException, match="amount is no readable double: 12,50"
    ):
        cast_columns(df, {"amount": "double"}, strict=True).collect()
