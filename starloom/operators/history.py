"""SCD Type 2 history and point-in-time lookups over bronze records.

Both operators first deduplicate to one row per key and delivery. Window size is therefore bounded
by the number of deliveries, regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.columns import ARRIVAL_ORDER, LANDED_AT, LINE_ID
from starloom.operators.latest import get_latest_records
from starloom.operators.lookup import join_lookup
from starloom.sources.paths import StoragePath
from starloom.sources.scratch import stage

# Histories with at most this many versions are searched directly, without chunking.
_SHORT_HISTORY_THRESHOLD = 16


def build_scd2_history(
    bronze: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build each key's versions, numbered from 1, with ``valid_from`` and exclusive ``valid_to``.

    A delivery starts a new version if any of ``tracked_cols`` changed since the previous delivery.
    """
    window = Window.partitionBy(*keys).orderBy(LANDED_AT)
    values = F.struct(*tracked_cols)
    return (
        _get_latest_per_delivery(bronze, keys, tracked_cols)
        .withColumn("_resent", values.eqNullSafe(F.lag(values).over(window)))
        .where(~F.col("_resent"))
        .select(
            *keys,
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            F.col(LANDED_AT).alias("valid_from"),
            F.lead(LANDED_AT).over(window).alias("valid_to"),
        )
    )


def with_member_as_of(
    df: DataFrame,
    bronze: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    scratch: StoragePath,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add each row's dimension member as of its landing time (``known``) and now (``current``).

    Both are structs of ``landed_at`` and the attributes, or null if no such version exists. A long
    history of n versions is split into chunks of about sqrt(n). Each row locates its chunk from the
    chunks' first versions and searches only that chunk, avoiding a scan of the full history.
    See ``join_lookup`` for ``origin``.
    """
    window = Window.partitionBy(*keys)
    count = F.count("*").over(window)
    chunk_size = F.when(
        count > _SHORT_HISTORY_THRESHOLD, F.ceil(F.sqrt(count))
    ).otherwise(1)
    chunks = (
        _get_latest_per_delivery(bronze, keys, attributes)
        .withColumn(
            "_run_no",
            F.ceil(F.row_number().over(window.orderBy(LANDED_AT)) / chunk_size),
        )
        .groupBy(*keys, "_run_no")
        .agg(F.collect_list(F.struct(LANDED_AT, *attributes)).alias("_run"))
    )
    chunks = stage(chunks, scratch)
    chunk_index = chunks.groupBy(*keys).agg(
        F.collect_list(F.array_min("_run")).alias("_firsts"),
        F.max(F.array_max("_run")).alias("current"),
    )
    long_chunks = chunks.where(F.size("_run") > 1).withColumn(
        "_start", F.array_min("_run")[LANDED_AT]
    )

    df = join_lookup(df, chunk_index, keys, ["_firsts", "current"], origin=origin)
    df = df.withColumn("known", _version_as_of_landing("_firsts"))
    df = df.withColumn("_start", F.col("known")[LANDED_AT])
    df = join_lookup(
        df, stage(long_chunks, scratch), [*keys, "_start"], ["_run"], origin=origin
    )
    df = df.withColumn("known", F.coalesce(_version_as_of_landing("_run"), "known"))
    return df.drop("_firsts", "_start", "_run")


def _version_as_of_landing(versions: str) -> Column:
    return F.array_max(
        F.filter(versions, lambda version: version[LANDED_AT] <= F.col(LANDED_AT))
    )


def _get_latest_per_delivery(
    bronze: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    keyed_df = bronze.dropna(subset=list(keys)).select(*keys, *ARRIVAL_ORDER, *columns)
    return get_latest_records(keyed_df, [*keys, LANDED_AT], [LINE_ID])
