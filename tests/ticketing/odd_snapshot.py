"""Generate a small snapshot with a high proportion of edge-case values.

All names, addresses, numbers and malformed strings are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.ticketing.model import COLUMNS

TICK = timedelta(microseconds=1)
TIME = pa.timestamp("us")

# Timestamps at and around the jobs' cutoffs, run times and deadlines. Two fall in DST transitions.
CUTOFFS = [
    datetime(2024, month, day)
    for month, day in [(1, 15), (5, 1), (7, 1), (7, 8), (12, 1)]
]
STORED_TIMESTAMPS = [
    datetime(2023, 12, 1),
    CUTOFFS[0],
    datetime(2024, 1, 20, 4, 5, 6, 7),
]
DELIVERY_TIMES = [
    datetime(1899, 12, 31),
    datetime(1900, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 2, 1),
    *STORED_TIMESTAMPS,
    *[cutoff + offset * TICK for cutoff in CUTOFFS for offset in (-1, 0, 1)],
]
FILE_TIMES = [
    datetime(2025, 1, day) + offset * TICK for day in (8, 22) for offset in (-1, 0, 1)
]

# The last two sort differently in UTF-8 and in UTF-16.
EDGE_CASE_IDS = ["", " ", "x1", "X1", " X1", "null", "\uff5e", "\U0001f600"]
TEXTS = [
    "",
    " ",
    "Ann",
    "ann ",
    'Bo "B", Ltd',
    '"',
    "é",
    "e\u0301",
    "名前",
    "a\\b",
    "x" * 1500,
]
DAYS = [
    f"2024-{month:02d}-{day:02d}" for month in (1, 6, 8, 9, 10, 12) for day in (1, 7, 8)
]
DAYS += [
    "2024-1-5",
    " 2024-02-29 ",
    "2024-03-01T25:00",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
DAYS += [
    "",
    "2024",
    "2024-02",
    "2024-02-30",
    "31/12/2024",
    "\t2024-01-01",
    "2024-01-011",
]
AIRPORTS = [f"A{number}" for number in range(12)] + EDGE_CASE_IDS
VALUES = {
    "booking_id": [f"B{number}" for number in range(120)] + EDGE_CASE_IDS,
    "passenger_id": ["P0"] * 25
    + [f"P{number}" for number in range(60)]
    + EDGE_CASE_IDS,
    "flight_id": [f"F{number}" for number in range(30)] + EDGE_CASE_IDS,
    "airport_id": AIRPORTS,
    "origin": AIRPORTS,
    "destination": AIRPORTS,
    "amount": [
        "12",
        "-3.50",
        " 1.2E+02 ",
        "0",
        "-0",
        "+.5",
        "7.",
        "0.1",
        "99.99",
        "1e6",
    ]
    + [
        "",
        " ",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "1.5d",
        "0x10",
        "١٢",
        "\t3",
        "1_000",
    ],
    "booking_date": DAYS,
    "flight_date": DAYS,
    "email": [
        "",
        " ",
        "A@x.example",
        " a@x.example",
        "É@x.example",
        "é@x.example",
        "12",
    ]
    + ["none@x.example"] * 90
    + [f"{number}@x.example" for number in range(200)],
    "phone": ["", "n/a", "+1 2", "(1)2", "١٢"]
    + [f"+999 {number}" for number in range(900)],
    "rescued_data": [None] * 9
    + [
        '{"Amount":" 5.5"}',
        '{"Amount":"x","channel":"web"}',
        '{"amount":"1","Channel":"é"}',
    ]
    + [
        '{"a.b":"1","":"2"}',
        ' {"channel":""} ',
        "{}",
        "",
        "[1]",
        '"text"',
        '{"cut":"of',
        "null",
    ],
}


def write_snapshot(output_dir: Path, size: int, seed: int = 0) -> Path:
    """Write all tables, with about ``size`` rows in the largest."""
    rng = Random(seed)
    size_divisors = {"bookings": 1, "flights": 5, "passengers": 3, "airports": 12}
    tables = {
        f"bronze_{name}": _generate_bronze(rng, name, size // n)
        for name, n in size_divisors.items()
    }
    for source in ("flights", "passengers", "airports"):
        tables[f"prior_dim_{source}"] = _generate_dimension(rng, source, size // 20)
    tables["prior_fact_bookings"] = _generate_facts(rng, tables, size // 4)
    tables |= _generate_landing_tables(rng, size // 16) | _generate_order_tables(
        rng, size // 20
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _sample_array(
    rng: Random, values: list, num_rows: int, data_type: pa.DataType = pa.string()
) -> pa.Array:
    return pa.array(rng.choices(values, k=num_rows), data_type)


def _random_strings(rng: Random, column: str, num_rows: int) -> pa.Array:
    values = VALUES.get(column, TEXTS)
    return _sample_array(rng, values + [None] * (len(values) // 12 + 1), num_rows)


def _with_duplicates(rng: Random, table: pa.Table) -> pa.Table:
    indices = [*range(len(table)), *rng.choices(range(len(table)), k=len(table) // 8)]
    rng.shuffle(indices)
    return table.take(pa.array(indices, pa.int64()))


def _generate_bronze(rng: Random, source: str, num_rows: int) -> pa.Table:
    columns = {
        "line_id": pa.array(
            rng.sample(range(-num_rows, num_rows), num_rows), pa.int64()
        )
    }
    columns |= {
        name: _random_strings(rng, name, num_rows)
        for name in (*COLUMNS[source], "rescued_data")
    }
    columns["landed_at"] = _sample_array(rng, DELIVERY_TIMES, num_rows, TIME)
    return _with_duplicates(rng, pa.table(columns))


def _random_dates(rng: Random, num_rows: int) -> pa.Array:
    dates = [
        date(2024, 1, 1) + timedelta(offset)
        for offset in (0, 6, 7, 13, 14, 29, 30, 59, 60)
    ]
    return _sample_array(rng, [None, *dates], num_rows, pa.date32())


def _generate_dimension(rng: Random, source: str, max_rows: int) -> pa.Table:
    natural_key, *attributes = COLUMNS[source]
    ids = _random_strings(rng, natural_key, max_rows).drop_null().unique()
    surrogate_keys = [
        number + (number % 3 << 33) for number in rng.sample(range(1, 999), len(ids))
    ]
    columns = {
        f"dim_{source[:-1]}_key": pa.array(surrogate_keys, pa.int64()),
        natural_key: ids,
    }
    columns |= {name: _random_strings(rng, name, len(ids)) for name in attributes}
    if source == "flights":
        columns["flight_date"] = _random_dates(rng, len(ids))
    for name in ("ingested_at_silver", "created_at", "updated_at"):
        columns[name] = _sample_array(rng, STORED_TIMESTAMPS, len(ids), TIME)
    return pa.table(columns)


def _generate_facts(
    rng: Random, tables: dict[str, pa.Table], num_rows: int
) -> pa.Table:
    amounts = [None, 0.0, -2.5, 10.25, 99.5] * 8 + [math.nan]
    columns = {
        "booking_id": _sample_array(rng, VALUES["booking_id"][-50:], num_rows),
        "amount": _sample_array(rng, amounts, num_rows, pa.float64()),
        "booking_date": _random_dates(rng, num_rows),
        "ingested_at_silver": _sample_array(rng, STORED_TIMESTAMPS, num_rows, TIME),
        "airport_id": _random_strings(rng, "airport_id", num_rows),
        "flight_id": _random_strings(rng, "flight_id", num_rows),
        "passenger_id": _sample_array(rng, VALUES["passenger_id"], num_rows),
    }
    for dimension in ("passenger", "flight", "airport"):
        surrogate_keys = tables[f"prior_dim_{dimension}s"].column(0).to_pylist()
        columns[f"dim_{dimension}_key"] = _sample_array(
            rng, surrogate_keys + [None] * 5 + [-1], num_rows, pa.int64()
        )
    return _with_duplicates(rng, pa.table(columns))


def _csv_line(rng: Random, fields: list[str | None]) -> str:
    def format_field(field: str) -> str:
        is_quoted = "," in field or '"' in field or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if is_quoted else field

    return ",".join(format_field(field or "") for field in fields)


def _generate_landing_tables(rng: Random, num_files: int) -> dict[str, pa.Table]:
    files, lines = [], []
    for file_id in rng.sample(range(-20, 200), num_files):
        source = rng.choice([*COLUMNS, *COLUMNS, "hotels"])
        column_names = [
            name for name in COLUMNS.get(source, ["id", "name"]) if rng.random() < 0.9
        ]
        column_names += rng.sample(
            ["Amount", "City", "x, y", " pad", "a.b", "line_id"], k=2
        )
        column_names = rng.sample(column_names, k=len(column_names) - rng.randrange(2))
        header = rng.choice(["", "", "\ufeff"]) + _csv_line(rng, column_names)
        files.append(
            (file_id, source, f"{file_id}.csv", rng.choice(FILE_TIMES), header)
        )
        for _ in range(rng.choice([0, 12, 24])):
            num_fields = len(column_names) + rng.choice([0, 0, 0, -2, 1, 2])
            fields = [
                _random_strings(rng, name, 1)[0].as_py()
                for name in [*column_names, "", ""][:num_fields]
            ]
            text = rng.choice([_csv_line(rng, fields)] * 9 + ["", "  ", ",,"])
            lines += [(file_id, text)] * rng.choice([1, 1, 1, 2])
        lines.append((999, "a line without a file"))

    line_ids = rng.sample(range(-9999, 9999), len(lines))
    file_schema = {
        "file_id": pa.int64(),
        "source_name": pa.string(),
        "file_name": pa.string(),
    }
    file_schema |= {"landed_at": TIME, "header_text": pa.string()}
    line_schema = {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "line_text": pa.string(),
    }
    return {
        "landing_files": _to_arrow_table(files, file_schema),
        "landing_lines": _to_arrow_table(
            [(n, *line) for n, line in zip(line_ids, lines)], line_schema
        ),
    }


def _to_arrow_table(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def _generate_order_tables(rng: Random, num_keys: int) -> dict[str, pa.Table]:
    ids = pa.array(range(num_keys), pa.int64())
    num_lines = num_keys * 10
    foreign_keys = list(range(-2, num_keys))
    ship_dates = [
        None,
        datetime(1900, 1, 1),
        datetime(1999, 1, 1),
        datetime(2000, 1, 1),
    ]
    lineitem = {
        "l_orderkey": _sample_array(rng, foreign_keys, num_lines, pa.int64()),
        "l_partkey": _sample_array(rng, [None, *foreign_keys], num_lines, pa.int64()),
        "l_suppkey": _sample_array(rng, [None, *foreign_keys], num_lines, pa.int64()),
        "l_linenumber": _sample_array(rng, [None, 1, 2, 3], num_lines, pa.int32()),
        "l_extendedprice": _sample_array(
            rng, [None, math.nan, 1.0, 2.0], num_lines, pa.float64()
        ),
        "l_shipdate": _sample_array(rng, ship_dates, num_lines, TIME),
    }
    return {
        "orders": pa.table({"o_orderkey": ids, "o_custkey": ids[::-1]}),
        "part": pa.table(
            {"p_partkey": ids, "p_name": _random_strings(rng, "name", num_keys)}
        ),
        "supplier": pa.table(
            {"s_suppkey": ids, "s_name": _random_strings(rng, "name", num_keys)}
        ),
        "lineitem": _with_duplicates(rng, pa.table(lineitem)),
    }
