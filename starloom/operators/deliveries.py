"""Data quality checks on bronze deliveries. A delivery is all rows with the same ``landed_at``.

All window functions here run on data that is already aggregated to one row per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.columns import LANDED_AT, LINE_ID, RESCUED_DATA
from starloom.functions.json_members import parse_json_object
from starloom.functions.times import hours_between
from starloom.operators.lookup import join_lookup
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage


def summarize_rescued_fields(bronze: DataFrame) -> DataFrame:
    """Return the row count, delivery count and first and last landing times per rescued field."""
    field_names = F.array_distinct(F.map_keys(parse_json_object(F.col(RESCUED_DATA))))
    return (
        bronze.where(F.col(RESCUED_DATA).isNotNull())
        .select(F.explode(field_names).alias("field_name"), LANDED_AT)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("rescued_rows"),
            F.count_distinct(LANDED_AT).alias("deliveries"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
    )


def find_conflicting_duplicates(
    bronze: DataFrame, keys: Sequence[str], columns: Sequence[str], scratch: StoragePath
) -> DataFrame:
    """Find keys that have conflicting values in ``columns`` within a single delivery.

    Duplicate keys within a delivery are rare, so find them first and compare only their values.
    """
    keyed = bronze.dropna(subset=list(keys))
    dup_keys = (
        keyed.groupBy(*keys, LANDED_AT)
        .count()
        .where("count > 1")
        .select(*keys)
        .distinct()
    )
    last_delivery = F.max(LANDED_AT).over(Window.partitionBy(*keys))
    return (
        join_lookup(
            keyed, stage(dup_keys, scratch), keys, [], how="inner", origin=keyed
        )
        .groupBy(*keys, LANDED_AT, *columns)
        .agg(F.count("*").alias("_copies"), F.max(LINE_ID).alias(LINE_ID))
        .groupBy(*keys, LANDED_AT)
        .agg(
            F.count("*").alias("versions"),
            F.sum("_copies").alias("tied_rows"),
            F.max(LINE_ID).alias("winning_line_id"),
        )
        .withColumn("is_current", F.col(LANDED_AT) == last_delivery)
        .where(F.col("versions") > 1)
    )


def delivery_statistics(bronze: DataFrame, source: str, key: str) -> DataFrame:
    """Summarize each delivery per ``source``: size, reloaded rows, new keys and preceding gap."""
    group_keys = [source, LANDED_AT]
    # Pack adjacent line ids into 64-bit bitmaps so that the distinct count shuffles few rows.
    line_bit = F.expr(f"shiftleft(1L, CAST({LINE_ID} & 63 AS INT))")
    line_counts = (
        bronze.groupBy(*group_keys, F.shiftright(LINE_ID, 6))
        .agg(F.count("*").alias("rows"), F.bit_count(F.bit_or(line_bit)).alias("lines"))
        .groupBy(*group_keys)
        .agg(F.sum("rows").alias("rows"), F.sum("lines").alias("lines"))
    )
    keyed = bronze.where(F.col(key).isNotNull())
    ids = keyed.groupBy(*group_keys).agg(F.count_distinct(key).alias("ids"))
    first_seen = keyed.groupBy(source, key).agg(F.min(LANDED_AT).alias(LANDED_AT))
    new_ids = first_seen.groupBy(*group_keys).agg(F.count("*").alias("new_ids"))
    previous_landed_at = F.lag(LANDED_AT).over(
        Window.partitionBy(source).orderBy(LANDED_AT)
    )
    counts = (
        line_counts.join(ids, group_keys, "left")
        .join(new_ids, group_keys, "left")
        .fillna(0)
    )
    return counts.select(
        *group_keys,
        F.col("rows").alias("delivered_rows"),
        (F.col("rows") - F.col("lines")).alias("reloaded_rows"),
        "new_ids",
        (F.col("ids") - F.col("new_ids")).alias("known_ids"),
        hours_between(previous_landed_at, F.col(LANDED_AT)).alias("gap_hours"),
    )
