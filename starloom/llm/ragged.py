"""Ragged arrays backed by a flat NumPy array, for vectorised batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.lengths = self.ends - self.starts

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy byte view of a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Convert strings to rows of code points. Nulls become empty rows."""
        utf32_bytes = str(cls.of_bytes(texts).values.data, "utf-8").encode("utf-32-le")
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls.of_lengths(np.frombuffer(utf32_bytes, "<u4"), lengths)

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> RaggedArray:
        """Convert numeric lists, or one ``field`` of struct lists. Null lists become empty rows."""
        values = lists.flatten() if field is None else lists.flatten().field(field)
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(values.to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the 64-bit sum of each row."""
        totals = np.zeros(len(self), np.result_type(self.values[:0].sum()))
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[ranges(self.starts[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where ``mask`` is true."""
        return RaggedArray.of_lengths(
            self.values[mask], RaggedArray(mask, self.offsets).sums()
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def split(self, is_start: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before each value where ``is_start`` is true.

        Returns the segments and the group offsets that ``joined`` needs to restore the rows.
        """
        is_boundary = np.append(is_start, True)
        is_boundary[self.starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the unique rows and the inverse indices that reconstruct the original array."""
        encoded = self.to_binary().dictionary_encode()
        unique = RaggedArray.of_bytes(encoded.dictionary)
        dtype = self.values.dtype
        inverse = encoded.indices.to_numpy().astype(np.intp)
        return (
            RaggedArray(unique.values.view(dtype), unique.offsets // dtype.itemsize),
            inverse,
        )

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary value."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_word_spans(
    texts: RaggedArray, is_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of the ``is_word`` runs, and offsets grouping them by text."""
    runs, group_offsets = texts.split(run_start_mask(is_word))
    is_word_run = is_word[runs.starts]
    return (
        runs.starts[is_word_run],
        runs.lengths[is_word_run],
        lengths_to_offsets(is_word_run)[group_offsets],
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``target_size``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*(starts or [0]), len(sizes)]))
