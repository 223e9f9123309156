"""Many-to-one lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import named
from starloom.operators import skew
from starloom.operators.buckets import (
    BUCKET_TYPES,
    choose_bucket_count,
    choose_join_hint,
    stage_in_buckets,
)
from starloom.sources.paths import StoragePath

# Left-side column names mapped to lookup table column names, or a list if they are the same.
ColumnPairs = Mapping[str, str] | Sequence[str]


class LookupSpec(NamedTuple):
    """The specification of a single lookup join. See ``join_lookup``."""

    members: DataFrame
    on: ColumnPairs
    take: ColumnPairs
    how: str = "left"


def join_lookup(
    rows: DataFrame,
    members: DataFrame,
    on: ColumnPairs,
    take: ColumnPairs,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the ``take`` columns from the lookup table ``members``, joining on the ``on`` columns.

    ``members`` must have one row per key. A null or unmatched key yields nulls, or drops the row
    with ``how="inner"``. Spark broadcasts the lookup table only if it is within the broadcast
    threshold; otherwise the join shuffles, and rows with hot keys are spread across tasks.

    Args:
        origin: The stored table that ``rows`` derives from, with some or all of the join keys.
            It is read if the join requires a shuffle. If it is small, only the lookup rows it
            references are shuffled; if it is large, its hot keys are salted.
    """
    return join_lookups(rows, [LookupSpec(members, on, take, how)], origin)


def join_lookups(
    rows: DataFrame,
    lookups: Iterable[LookupSpec],
    origin: DataFrame | None = None,
    scratch: StoragePath | None = None,
) -> DataFrame:
    """Apply several lookups on keys already in ``rows``, detecting all hot keys in one scan.

    Args:
        scratch: A folder for bucketed joins, which avoid a shuffle when both the origin and a
            lookup table are large. Buckets are written eagerly, and the result reads from them.
    """
    joins = {
        f"_hash_{index}": _LookupJoin(rows, lookup)
        for index, lookup in enumerate(lookups)
    }
    if origin is not None and not origin.isStreaming:
        shuffle_joins = {
            name: join for name, join in joins.items() if join.must_shuffle()
        }
        if shuffle_joins and not skew.fits_broadcast(origin):
            hashes = [
                join.hashes(origin)[0].alias(name)
                for name, join in shuffle_joins.items()
            ]
            for name, hot_hashes in skew.find_hot_keys(origin.select(*hashes)).items():
                joins[name].salt(origin, hot_hashes)
            # The catalog would expand glob characters in a table path.
            if scratch is not None and scratch.pattern == str(scratch):
                return _apply_bucketed_joins(
                    rows, list(joins.values()), origin, scratch
                )
        else:
            for join in shuffle_joins.values():
                join.narrow_to(origin)
    for join in joins.values():
        rows = join.apply(rows)
    return rows


def _apply_bucketed_joins(
    rows: DataFrame, joins: list[_LookupJoin], origin: DataFrame, scratch: StoragePath
) -> DataFrame:
    """Apply all joins, bucketable ones first, so that fewer added columns are staged."""
    columns = [*rows.columns, *[name for join in joins for name in join.take]]
    has_distinct_names = len({name.lower() for name in columns}) == len(columns)
    bucketable = [
        join for join in joins if has_distinct_names and join.suits_buckets(rows)
    ]
    bucketable.sort(key=lambda join: skew.estimated_bytes(join.members))
    for join in bucketable:
        num_buckets = choose_bucket_count(origin, join.members)
        rows = (
            join.apply_in_buckets(rows, num_buckets, scratch)
            if num_buckets
            else join.apply(rows)
        )
    for join in joins:
        if join not in bucketable:
            rows = join.apply(rows)
    return rows.select(*map(named, columns)) if bucketable else rows


class _LookupJoin:
    """A lookup join that can be pre-filtered, salted or bucketed when it requires a shuffle."""

    def __init__(self, rows: DataFrame, lookup: LookupSpec) -> None:
        self._on = _pairs(lookup.on)
        self.take = _pairs(lookup.take)
        self._how = lookup.how
        required_cols = dict.fromkeys([*self._on.values(), *self.take.values()])
        self.members = lookup.members.select(*map(named, required_cols))
        # Equal keys have the same hash only if they have the same type.
        lookup_keys = self.members.select(*map(named, self._on.values()))
        self._types = rows.select(*map(named, self._on)).union(lookup_keys).schema
        self._is_hot: list[Column] = []

    def must_shuffle(self) -> bool:
        return not skew.fits_broadcast(self.members)

    def suits_buckets(self, rows: DataFrame) -> bool:
        """Return whether the join would shuffle and its keys have matching, bucketable types."""
        dtypes = [
            [dtype for _, dtype in side.select(*map(named, dict.fromkeys(keys))).dtypes]
            for side, keys in ((rows, self._on), (self.members, self._on.values()))
        ]
        return (
            self.must_shuffle()
            and dtypes[0] == dtypes[1]
            and BUCKET_TYPES.issuperset(dtypes[0])
        )

    def hashes(self, origin: DataFrame) -> list[Column]:
        """Return the left-side and lookup-side hashes of the join keys present in ``origin``."""
        origin_cols = {name.lower() for name in origin.columns}
        pairs = [
            pair
            for name, pair in zip(self._on, self._ids())
            if name.lower() in origin_cols
        ]
        return [F.xxhash64(*side) for side in zip(*pairs)]

    def narrow_to(self, origin: DataFrame) -> None:
        row_hash, lookup_hash = self.hashes(origin)
        origin_hashes = origin.select(row_hash.alias("_hash")).distinct()
        self.members = self.members.join(
            origin_hashes, lookup_hash == F.col("_hash"), "left_semi"
        )

    def salt(self, origin: DataFrame, hot_hashes: list) -> None:
        if hot_hashes:
            self._is_hot = [
                key_hash.isin(hot_hashes) for key_hash in self.hashes(origin)
            ]

    def apply(self, rows: DataFrame) -> DataFrame:
        rows, members, salt_cols = self._salted(rows)
        key_pairs = self._ids("rows", "members")
        key_pairs += [
            (named(name, "rows"), named(name, "members")) for name in salt_cols
        ]
        return self._joined(rows, members, skew.skew_join_condition(*zip(*key_pairs)))

    def apply_in_buckets(
        self, rows: DataFrame, num_buckets: int, scratch: StoragePath
    ) -> DataFrame:
        rows, members, salt_cols = self._salted(rows)
        on = {**self._on, **_pairs(salt_cols)}
        rows = stage_in_buckets(rows, list(on), num_buckets, scratch)
        members = stage_in_buckets(members, list(on.values()), num_buckets, scratch)
        conditions = [
            named(name, "rows") == named(key, "members") for name, key in on.items()
        ]
        return self._joined(
            rows, members.hint(choose_join_hint(members, num_buckets)), conditions
        )

    def _salted(self, rows: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides, salted if any key is hot, and the names of any added salt columns."""
        if not self._is_hot:
            return rows, self.members, []
        members = skew.explode_salts(self.members, self._is_hot[1])
        return skew.add_salt(rows, self._is_hot[0]), members, ["_salt"]

    def _joined(
        self, rows: DataFrame, members: DataFrame, condition: Column | list[Column]
    ) -> DataFrame:
        joined = rows.alias("rows").join(members.alias("members"), condition, self._how)
        lookup_cols = [
            named(source, "members").alias(name) for name, source in self.take.items()
        ]
        return joined.select("rows.*", *lookup_cols).drop("_salt")

    def _ids(self, rows: str | None = None, members: str | None = None) -> list[tuple]:
        return [
            (
                named(name, rows).cast(field.dataType),
                named(key, members).cast(field.dataType),
            )
            for (name, key), field in zip(self._on.items(), self._types)
        ]


def _pairs(columns: ColumnPairs) -> dict[str, str]:
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )
