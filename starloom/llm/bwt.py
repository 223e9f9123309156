"""Build a shard's suffix array, and its LCP array via the Burrows-Wheeler transform.

The shard is treated as a cyclic string, so it needs no sentinel and may contain any byte value.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.ragged import run_start_mask, ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling: each pass sorts by the ranks of several adjacent prefixes, at least
    doubling the sorted length. Positions are packed into the low bits of the sort key if they fit.
    """
    positions = np.arange(len(text), dtype=np.uint64)
    position_bits = len(text).bit_length()
    ranks = (np.cumsum(np.bincount(text) > 0) - 1)[text].astype(np.uint64)
    sorted_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        max_packed_ranks = (64 - position_bits) // rank_bits
        num_prefixes = max(max_packed_ranks, 2)
        keys = ranks
        for step in range(1, num_prefixes):
            keys = keys << rank_bits | np.roll(ranks, -step * sorted_length)
        if num_prefixes <= max_packed_ranks:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & 2**position_bits - 1).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_length *= num_prefixes
        if sorted_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.uint64) - 1


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Suffixes that share a prefix form an interval. At each level, every interval is extended
    backwards by each byte that precedes it. An interval at level ``n + 1`` with an unvisited end
    position implies an LCP of ``n`` there, and only those intervals are extended further (Beller,
    Gog, Ohlebusch and Schnattinger, 2013). The search stops at ``limit`` even for longer repeats.
    """
    bwt = _RunLengthBWT(text[suffixes - 1])
    lcp = np.full(len(text) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    starts = np.array([0])
    ends = np.array([len(text) - 1])
    for length in range(limit):
        starts, ends = bwt.extend_backwards(starts, ends)
        unvisited = np.flatnonzero(lcp[ends + 1] == limit)
        if len(unvisited) == 0:
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends + 1] = length
    return lcp[:-1]


class _RunLengthBWT:
    """Run-length encoded Burrows-Wheeler transform (the byte preceding each sorted suffix)."""

    def __init__(self, bwt: np.ndarray) -> None:
        self._longer_suffix = np.empty(len(bwt), np.int32)
        self._longer_suffix[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))

        is_run_start = run_start_mask(bwt)
        self._run_of = np.cumsum(is_run_start) - 1
        self._run_first = np.flatnonzero(is_run_start)
        self._run_last = np.append(self._run_first[1:], len(bwt)) - 1

        # Link each run to the previous and next run of the same byte.
        run_bytes = bwt[self._run_first]
        by_byte = np.argsort(run_bytes, kind="stable")
        successors = np.flatnonzero(~run_start_mask(run_bytes[by_byte]))
        self._run_before = np.full(len(by_byte), -1)
        self._run_before[by_byte[successors]] = by_byte[successors - 1]
        self._run_after = np.full(len(by_byte), len(by_byte))
        self._run_after[by_byte[successors - 1]] = by_byte[successors]

    def extend_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend disjoint, inclusive intervals by each preceding byte (one backward search step).

        A byte's first and last occurrences in an interval map to the bounds of the new interval.
        The new intervals are also disjoint, so sorting their bounds pairs them up.
        """
        first_runs = self._run_of[starts]
        last_runs = self._run_of[ends]
        counts = last_runs - first_runs + 1
        runs = ranges(first_runs, counts)
        interval_ids = np.repeat(np.arange(len(counts)), counts)
        first_indices = np.flatnonzero(
            self._run_before[runs] < first_runs[interval_ids]
        )
        last_indices = np.flatnonzero(self._run_after[runs] > last_runs[interval_ids])
        bounds = (
            np.maximum(
                self._run_first[runs[first_indices]],
                starts[interval_ids[first_indices]],
            ),
            np.minimum(
                self._run_last[runs[last_indices]], ends[interval_ids[last_indices]]
            ),
        )
        return tuple(
            np.sort(self._longer_suffix[positions]).astype(np.intp)
            for positions in bounds
        )
