"""Hamming-distance self-join on fingerprints, using a meet-in-the-middle search.

Two fingerprints within a given radius share a variant that each can reach by flipping at most half
that many bits, rounded up. Every fingerprint generates all such variants, and collisions become
candidate pairs that are then verified.

The shuffle key is the variant's cell, a hash bucket computed by XORing its groups of bits. This
hash is linear, so a fingerprint's variants in a cell can be derived from the fingerprint and the
cell id. They are shuffled as one row and expanded afterwards, so the 2,081 variants of radius 4
need only dozens of rows. The cell id depends on every bit, which avoids skew even when many
fingerprints are similar.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.ragged import RaggedArray, run_start_mask

_FINGERPRINT_BITS = 64
MAX_DISTANCE = 8


def find_hamming_edges(
    nodes: DataFrame, node_count: int, max_distance: int, cell_variants: int = 2**20
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    Fingerprints that share a variant are linked only to the smallest node among them, and each pair
    is emitted for only one shared variant. Both nodes of an omitted pair are adjacent to a smaller
    node, so connected components are preserved.

    Args:
        nodes: Rows with long columns ``node`` and ``fingerprint``. Fingerprints must be unique.
        node_count: Approximate number of nodes.
        cell_variants: Target number of variants for a task to sort at a time.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    max_flips = (max_distance + 1) // 2
    variant_count = node_count * sum(
        comb(_FINGERPRINT_BITS, n_flips) for n_flips in range(max_flips + 1)
    )
    cell_bits = max((variant_count // cell_variants).bit_length(), 1)
    cell_deltas, masks = _group_masks_by_cell_delta(max_flips, cell_bits)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        row_masks = masks.take(np.searchsorted(cell_deltas, cell["move"].to_numpy()))
        endpoints = _find_matching_pairs(
            cell["fingerprint"].to_numpy().view(np.uint64), row_masks, max_distance
        )
        return pa.table([cell["node"].take(rows) for rows in endpoints], ["a", "b"])

    base_cell = _cell_id(F.col("fingerprint"), cell_bits).alias("cell")
    return (
        nodes.select("node", "fingerprint", base_cell)
        .withColumn("move", F.explode(F.lit(cell_deltas)))
        .withColumn("cell", F.col("cell").bitwiseXOR(F.col("move")))
        .groupBy("cell")
        .applyInArrow(find_cell_edges, "a long, b long")
    )


def _cell_id(fingerprint: Column, cell_bits: int) -> Column:
    bit_groups = [
        F.shiftrightunsigned(fingerprint, shift)
        for shift in range(0, _FINGERPRINT_BITS, cell_bits)
    ]
    return reduce(lambda acc, x: acc.bitwiseXOR(x), bit_groups).bitwiseAND(
        2**cell_bits - 1
    )


def _group_masks_by_cell_delta(
    max_flips: int, cell_bits: int
) -> tuple[np.ndarray, RaggedArray]:
    """Group all masks with at most ``max_flips`` set bits by their XOR delta to the cell id."""
    masks_by_delta = defaultdict(list)
    for n_flips in range(max_flips + 1):
        for bits in combinations(range(_FINGERPRINT_BITS), n_flips):
            delta = reduce(xor, [1 << bit % cell_bits for bit in bits], 0)
            masks_by_delta[delta].append(sum(1 << bit for bit in bits))
    deltas = sorted(masks_by_delta)
    masks = np.array(
        [mask for delta in deltas for mask in masks_by_delta[delta]], np.uint64
    )
    return np.array(deltas), RaggedArray.of_lengths(
        masks, [len(masks_by_delta[delta]) for delta in deltas]
    )


def _find_matching_pairs(
    fingerprints: np.ndarray, masks: RaggedArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of verified pairs in one cell. Rows must be in ascending node order."""
    variants = np.repeat(fingerprints, masks.lengths) ^ masks.values
    order = np.argsort(variants)
    is_first = run_start_mask(variants[order])
    has_collision = ~(is_first & np.roll(is_first, -1))
    order = order[has_collision]
    rows, flip_masks = masks.rows()[order], masks.values[order]
    collision_groups = RaggedArray(
        rows, np.flatnonzero(np.append(is_first[has_collision], True))
    )

    # With an odd radius, only a fingerprint with at most max_distance // 2 flipped bits is
    # guaranteed to be within range of all others in its group.
    eligible_rows = np.where(
        np.bitwise_count(flip_masks) <= max_distance // 2, rows, len(fingerprints)
    )
    min_rows = np.repeat(
        np.minimum.reduceat(eligible_rows, collision_groups.starts),
        collision_groups.lengths,
    )
    rows, flip_masks, min_rows = (
        column[min_rows < rows] for column in (rows, flip_masks, min_rows)
    )

    # Deduplicate: emit a pair only if the larger node flipped the upper half of the differing bits.
    upper_half = fingerprints[rows] ^ fingerprints[min_rows]
    distances = np.bitwise_count(upper_half)
    for n_cleared in range(max_distance // 2):
        upper_half = np.where(
            distances // 2 > n_cleared, upper_half & upper_half - 1, upper_half
        )
    is_edge = (distances <= max_distance) & (flip_masks == upper_half)
    return min_rows[is_edge], rows[is_edge]
