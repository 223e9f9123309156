"""Tests for CSV field and JSON member handling. The malformed inputs are synthetic."""

import csv
import io
import json
from random import Random

from pyspark.sql import functions as F

from starloom.functions.csv_fields import parse_header, split_fields
from starloom.functions.json_members import format_json_member, parse_json_object
from tests.support import evaluate


def csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\é😀', k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 7), k=500)
    ]
    lines = [
        csv_line(record, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        for record in records
    ]
    assert evaluate(spark, split_fields(F.col("value")), lines) == records


def test_split_fields_handles_very_long_quoted_field(spark):
    record = ['say "so", ' * 50_000, "end"]
    line = csv_line(record, csv.QUOTE_ALL)
    assert evaluate(spark, split_fields(F.col("value")), [line]) == [record]


def test_split_fields_preserves_unbalanced_quotes(spark):
    lines = ['5" nail,b', '"open,b', '",b']
    expected = [['5" nail', "b"], ['"open', "b"], ['"', "b"]]
    assert evaluate(spark, split_fields(F.col("value")), lines) == expected


def test_parse_header_strips_bom_and_quotes(spark):
    assert evaluate(spark, parse_header(F.col("value")), ['\ufeff"a", b']) == [
        ["a", " b"]
    ]


def test_json_members_round_trip(spark):
    texts = ["plain", '{"inner"}', "}", "back\\slash", "tab\tand\x01", "😀", ""]
    json_expr = F.concat(
        F.lit("{"), format_json_member(F.col("value"), F.col("value")), F.lit("}")
    )
    expected = [{text: text} for text in texts]
    assert [json.loads(text) for text in evaluate(spark, json_expr, texts)] == expected
    assert evaluate(spark, parse_json_object(json_expr), texts) == expected


def test_json_keys_are_case_sensitive(spark):
    members = evaluate(
        spark, parse_json_object(F.col("value")), [' {"a":"1","A":"2"}\n']
    )
    assert members == [{"a": "1", "A": "2"}]


def test_parse_json_object_returns_null_unless_input_is_exactly_one_object(spark):
    texts = [
        None,
        "",
        "null",
        "7",
        '[{"a":"1"}]',
        '{"a":"1"',
        "{'a':'1'}",
        '{"a":"1"} x',
    ]
    texts += ['{"a":"1"},{"b":"2"}', '{"a":"1"}{"b":"2"}']
    assert evaluate(spark, parse_json_object(F.col("value")), texts) == [None] * len(
        texts
    )
