"""Union per-table results into a single labelled DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``label_column``."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
