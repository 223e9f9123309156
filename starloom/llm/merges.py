"""Vectorised byte-pair encoding (BPE) merges over batches of sequences."""

from __future__ import annotations

import numpy as np

from starloom.llm.hashing import MISSING, SortedHashIndex, mix64
from starloom.llm.ragged import RaggedArray, run_start_mask, slice_by_size

_NO_RANK = np.iinfo(np.int32).max
_SYMBOLS_PER_STEP = 2**16


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a collision-free hash key for each pair of symbols."""
    return mix64(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32))


class MergeRules:
    """BPE rules ``left + right -> merged``, applied lowest rank first, then leftmost first."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, ranks: np.ndarray
    ) -> None:
        self._pairs = SortedHashIndex(pair_keys(left, right))
        self._merged = merged.astype(np.int32)
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)

        # If no merge can create a pair of equal or lower rank, all occurrences of a sequence's
        # best pair can be merged in one iteration. Otherwise only the leftmost is safe to merge.
        creation_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged, ranks)
        is_dependency_ordered = np.all(
            np.maximum(creation_ranks[left], creation_ranks[right]) < ranks
        )
        self._all_places = bool(is_dependency_ordered) and len(np.unique(ranks)) == len(
            ranks
        )

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Apply merges until no rule matches, and return the resulting sequences."""
        batch_slices = slice_by_size(sequences.lengths, _SYMBOLS_PER_STEP)
        symbols = np.concatenate(
            [self._survivors(sequences[batch_slice]) for batch_slice in batch_slices]
        )
        return RaggedArray(symbols, sequences.offsets).where(symbols != MISSING)

    def _survivors(self, sequences: RaggedArray) -> np.ndarray:
        """Return each final symbol at its start position in the input, and ``MISSING`` elsewhere.

        Each iteration merges every sequence's lowest-ranked pair and drops finished sequences from
        the working set.
        """
        symbols = sequences.values.astype(np.int32)
        rows = sequences.rows()
        result = symbols.copy()
        positions = np.arange(len(symbols))
        rule_ids = self._rules_at(positions, symbols, rows)
        while len(symbols):
            ranks = self._ranks[rule_ids]
            starts = np.flatnonzero(run_start_mask(rows))
            lengths = np.append(starts[1:], len(rows)) - starts
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(lengths)
            is_active = min_ranks != _NO_RANK
            left_idx = self._without_conflicts(
                np.flatnonzero(is_active & (ranks == min_ranks)), rows
            )
            result[positions[left_idx]] = symbols[left_idx] = self._merged[
                rule_ids[left_idx]
            ]
            result[positions[left_idx + 1]] = MISSING
            is_active[left_idx + 1] = False

            is_stale = np.zeros(len(symbols), bool)
            is_stale[left_idx] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            rows = rows[active]
            positions = positions[active]
            rule_ids = rule_ids[active]
            is_stale = is_stale[active]
            stale = np.flatnonzero(is_stale | np.roll(is_stale, -1))
            rule_ids[stale] = self._rules_at(stale, symbols, rows)
        return result

    def _rules_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        rule_ids = self._pairs.find(pair_keys(symbols[left_idx], symbols[right_idx]))
        return np.where(
            (left_idx < right_idx) & (rows[left_idx] == rows[right_idx]),
            rule_ids,
            MISSING,
        )

    def _without_conflicts(self, left_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if not self._all_places:
            return left_idx[run_start_mask(rows[left_idx])]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        is_run_start = np.diff(left_idx, prepend=-2) > 1
        return left_idx[
            (left_idx - np.maximum.accumulate(left_idx * is_run_start)) & 1 == 0
        ]
