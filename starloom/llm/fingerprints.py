"""Text fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

All prefix hashes are computed in one pass. Any span's hash can be derived from two of them, so
spans can be compared in constant time and longest common extensions found by binary search.

All functions operate row by row on whole texts and count in code points. Null text is treated as
empty. Equal spans always have equal hashes; the collision probability is about 1 in 2^62 for
non-adversarial input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.batches import batched_udf, make_struct_array, sanitize_utf8
from starloom.llm.ragged import RaggedArray

# The two largest primes below 2^31, each with an arbitrary base larger than any code point.
_MODULI_AND_BASES = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 972_663_749))
_DIGIT_BITS = 11
_BATCH_BYTES = 2**19
_COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long,"
    " likeness double"
)


def fingerprint(text: Column | str) -> Column:
    """Encode the text's length and hash as 24 hex digits. Equal texts have equal fingerprints."""
    return batched_udf(lambda texts: PrefixHashes(texts).fingerprints(), "string")(
        sanitize_utf8(text)
    )


def compare_texts(text: Column | str, other: Column | str) -> Column:
    """Return a struct of both fingerprints, common prefix and suffix lengths, and a similarity score.

    ``common_prefix`` and ``common_suffix`` do not overlap. ``likeness`` is the fraction of the longer
    text that they cover: 1 for equal texts, including empty ones, and 0 if both ends differ.
    """
    return batched_udf(_compare_batch, _COMPARISON_SCHEMA, _BATCH_BYTES)(
        sanitize_utf8(text), sanitize_utf8(other)
    )


def longest_common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Count the consecutive matching code points in two texts from the given zero-based offsets.

    Returns 0 if either offset is null or out of bounds.
    """
    extension_udf = batched_udf(_common_extension_batch, "long", _BATCH_BYTES)
    return extension_udf(
        sanitize_utf8(text), _place(start), sanitize_utf8(other), _place(other_start)
    )


def span_hashes(text: Column | str, spans: Column | str) -> Column:
    """Hash each ``(start, end)`` span of a text, for use in comparisons or as a join key.

    Hashes are position-independent. Spans are clipped to the text, a null bound is treated as 0,
    and a null list is treated as empty.
    """
    return batched_udf(_hash_spans, "array<long>", _BATCH_BYTES)(
        sanitize_utf8(text), spans
    )


class PrefixHashes:
    """Prefix sums of ``(code point + 1) * base ** position`` over a batch of texts, for two moduli."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = RaggedArray.of_code_points(texts)
        symbols = self.texts.values + np.uint64(1)
        self._sums = np.zeros((len(_POLYNOMIALS), len(symbols) + 1), np.uint64)
        for polynomial, sums in zip(_POLYNOMIALS, self._sums):
            np.cumsum(polynomial.terms(symbols), out=sums[1:])

    def of_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the given spans. ``starts`` are offsets into the flattened batch."""
        hashes = np.zeros(len(starts), np.uint64)
        for polynomial, sums in zip(_POLYNOMIALS, self._sums):
            totals = sums[starts + lengths] - sums[starts]
            hashes = hashes << np.uint64(32) | polynomial.moved_to_front(totals, starts)
        return hashes

    def fingerprints(self) -> pa.Array:
        lengths = self.texts.lengths
        pairs = zip(
            lengths.tolist(), self.of_spans(self.texts.starts, lengths).tolist()
        )
        return pa.array(
            [f"{length:08x}{value:016x}" for length, value in pairs], pa.string()
        )

    def agreement(
        self,
        offsets: np.ndarray,
        other: PrefixHashes,
        other_offsets: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Find the longest common extension of each pair of offsets by vectorized binary search."""
        min_lengths = np.zeros_like(max_lengths)
        while np.any(min_lengths < max_lengths):
            mid = (min_lengths + max_lengths + 1) // 2
            shift = mid if backwards else 0
            hashes = self.of_spans(offsets - shift, mid)
            is_match = hashes == other.of_spans(other_offsets - shift, mid)
            min_lengths = np.where(is_match, mid, min_lengths)
            max_lengths = np.where(is_match, max_lengths, mid - 1)
        return min_lengths


class _Polynomial:
    """Modular powers of a base and its inverse, using one small lookup table per exponent digit."""

    def __init__(self, modulus: int, base: int) -> None:
        self._modulus = np.uint64(modulus)
        self._forward = self._tables(base)
        self._backward = self._tables(pow(base, -1, modulus))

    def terms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute ``symbol * base ** position % modulus`` for every symbol."""
        row_starts = np.arange(0, len(symbols), 2**_DIGIT_BITS)
        row_powers = self._times_power(np.uint64(1), self._forward, row_starts)
        powers = self._reduced(
            np.outer(row_powers, self._forward[0]).ravel()[: len(symbols)]
        )
        return self._reduced(symbols * powers)

    def moved_to_front(self, totals: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Normalize span sums as if each span started at position 0."""
        return self._times_power(self._reduced(totals), self._backward, starts)

    def _times_power(
        self, values: np.ndarray, tables: list, exponents: np.ndarray
    ) -> np.ndarray:
        for digit_index, table in enumerate(tables):
            digits = exponents >> digit_index * _DIGIT_BITS & 2**_DIGIT_BITS - 1
            values = self._reduced(values * table[digits])
        return values

    def _tables(self, base: int) -> list[np.ndarray]:
        tables = []
        for _ in range(0, 32, _DIGIT_BITS):
            table = np.ones(1, np.uint64)
            for _ in range(_DIGIT_BITS):
                table = np.append(table, self._reduced(table * np.uint64(base)))
                base = base * base % int(self._modulus)
            tables.append(table)
        return tables

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        return values % self._modulus


_POLYNOMIALS = [_Polynomial(modulus, base) for modulus, base in _MODULI_AND_BASES]


def _place(start: Column | str) -> Column:
    return F.coalesce(start, F.lit(-1)).cast("long")


def _compare_batch(texts: pa.Array, others: pa.Array) -> pa.Array:
    left = PrefixHashes(texts)
    right = PrefixHashes(others)
    shorter, longer = np.sort([left.texts.lengths, right.texts.lengths], axis=0)
    prefix = left.agreement(left.texts.starts, right, right.texts.starts, shorter)
    suffix = left.agreement(
        left.texts.ends, right, right.texts.ends, shorter - prefix, True
    )
    return make_struct_array(
        fingerprint=left.fingerprints(),
        other_fingerprint=right.fingerprints(),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.divide(
            prefix + suffix, longer, out=np.ones(len(longer)), where=longer > 0
        ),
    )


def _common_extension_batch(
    texts: pa.Array, starts: pa.Array, others: pa.Array, other_starts: pa.Array
) -> pa.Array:
    def to_batch_offsets(hashes: PrefixHashes, offsets: pa.Array) -> np.ndarray:
        offsets = offsets.to_numpy()
        lengths = hashes.texts.lengths
        return hashes.texts.starts + np.where(
            offsets < 0, lengths, np.minimum(offsets, lengths)
        )

    left = PrefixHashes(texts)
    right = PrefixHashes(others)
    left_offsets = to_batch_offsets(left, starts)
    right_offsets = to_batch_offsets(right, other_starts)
    max_lengths = np.minimum(
        left.texts.ends - left_offsets, right.texts.ends - right_offsets
    )
    return pa.array(left.agreement(left_offsets, right, right_offsets, max_lengths))


def _hash_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    starts = RaggedArray.of_lists(spans, "start")
    ends = RaggedArray.of_lists(spans, "end")
    rows = starts.rows()
    lengths = hashes.texts.lengths[rows]
    clipped_starts = np.clip(np.nan_to_num(starts.values), 0, lengths).astype(np.int64)
    clipped_ends = np.clip(np.nan_to_num(ends.values), clipped_starts, lengths).astype(
        np.int64
    )
    values = hashes.of_spans(
        hashes.texts.starts[rows] + clipped_starts, clipped_ends - clipped_starts
    )
    return RaggedArray(values.view(np.int64), starts.offsets).to_lists()
