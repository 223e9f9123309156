"""Minimizer keys for grouping identical text windows without emitting a record per window.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al.,
2004). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.hashing import mix64
from starloom.llm.ragged import RaggedArray, run_start_mask, ranges

# Windows per chunk, small enough for their hashes to fit in the CPU cache.
_CHUNK_SIZE = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    If two windows are identical, ``sightings`` sums to at least two across their anchor's runs.
    """

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def find_anchor_runs(
    texts: RaggedArray, window_size: int, anchor_size: int, block_size: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover each window exactly once and never cross a multiple of ``block_size``."""
    window_counts = np.maximum(texts.lengths - window_size + 1, 0)
    block_counts = -(-window_counts // block_size)
    block_starts = np.repeat(texts.starts, block_counts) + block_size * ranges(
        np.zeros_like(block_counts), block_counts
    )
    boundaries = np.union1d(block_starts, texts.starts + window_counts)

    for start in range(0, len(texts.values) - window_size + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            texts.values[start : start + _CHUNK_SIZE + window_size - 1], anchor_size
        )
        minimizers = _sliding_minimum(hashes, window_size - anchor_size + 1)
        # Count a new occurrence when the anchor changes, or persists after one copy leaves the window.
        is_run_start = run_start_mask(minimizers)
        is_new_occurrence = is_run_start | np.roll(
            hashes[: len(minimizers)] == minimizers, 1
        )
        is_new_occurrence[_offsets_in_range(texts.starts, start, len(minimizers))] = (
            True
        )
        is_run_start[_offsets_in_range(boundaries, start, len(minimizers))] = True

        runs = RaggedArray(
            is_new_occurrence, np.flatnonzero(np.append(is_run_start, True))
        )
        rows = np.searchsorted(texts.offsets, start + runs.starts, "right") - 1
        first_windows = start + runs.starts - texts.starts[rows]
        columns = (
            rows,
            first_windows,
            runs.lengths,
            minimizers[runs.starts].view(np.int64),
            runs.sums(),
        )
        in_bounds = first_windows < window_counts[rows]
        yield AnchorRuns(*[column[in_bounds] for column in columns])


def _offsets_in_range(positions: np.ndarray, start: int, count: int) -> np.ndarray:
    low, high = np.searchsorted(positions, [start, start + count])
    return positions[low:high] - start


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    covered = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - covered + 1, "<u8", padded, strides=(1,))
    hashes = words << np.uint64(64 - 8 * covered)
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
