"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "a",
    "12345 67.8",
    "nul\0byte",
    "Ünïcödé ÉCOLE ß İ ǅ é",
    "日本語のテキスト、句読点。",
    "🙂👍🏽 \U0010ffff �﻿",
    "no break wide　　spaces\u0085\u001c end ",
    "it's they'll I'M we'd've ''s 'tis \n's !'s",
    "a" * 5000,
    " " * 300 + "x",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, which may contain nulls."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def random_texts(alphabet: Iterable[str], count: int, longest: int) -> list[str]:
    rng, symbols = random.Random(0), list(alphabet)
    return [
        "".join(rng.choices(symbols, k=rng.randint(0, longest))) for _ in range(count)
    ]


def stored(folder: Path, table: str, column: str, key: str = "doc_id") -> dict:
    """Read one column of a Parquet table into a dict indexed by the ``key`` column."""
    data = pq.read_table(folder / f"{table}.parquet").to_pydict()
    return dict(zip(data[key], data[column]))
