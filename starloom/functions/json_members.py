"""Serialize and parse the JSON objects that hold rescued fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"


def format_json_member(name: Column, value: Column) -> Column:
    """Format a ``"name":"value"`` pair with JSON escaping."""
    return F.btrim(F.to_json(F.create_map(name, value)), F.lit("{}"))


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level members into a case-sensitive map, or return null if invalid."""
    # Spark's parser stops after the first value. Wrapping it in an array forces it to read the rest.
    bracketed = F.concat(F.lit("["), text, F.lit("]"))
    values = F.from_json(bracketed, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    ends_with_brace = F.rtrim(text, F.lit(_JSON_WHITESPACE)).endswith("}")
    singletons = F.filter(F.array(values), lambda parsed: F.size(parsed) == 1)
    return F.when(ends_with_brace, F.get(F.flatten(singletons), 0))
