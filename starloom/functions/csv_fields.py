"""Parse CSV lines with a variable number of fields.

``from_csv`` needs the field count up front and rejects lines that do not match, but ingestion must
preserve any extra fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a comma followed by either a quoted field or everything up to the next comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace and empty fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def parse_header(header: Column) -> Column:
    """Split a header line into column names, stripping any leading byte order mark."""
    return split_fields(F.regexp_replace(header, _BYTE_ORDER_MARK, ""))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
