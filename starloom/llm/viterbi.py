"""Viterbi segmentation of words into subword pieces, vectorised over words of equal length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from starloom.llm.hashing import MISSING, SortedHashIndex, ngram_hashes
from starloom.llm.ragged import RaggedArray, run_start_mask, slice_by_size

_CHARACTERS_PER_GROUP = 2**17
_POSITIONS_PER_PROBE = 2**12

# Element-wise predicate on two arrays of piece ids: whether the second piece may follow the first.
AdjacencyRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Segmenter:
    """Finds the highest-scoring segmentation of a word into pieces.

    Args:
        pieces: Each piece's code points. Empty pieces never match.
        scores: Each piece's score.
        unk_id: Id of the piece used for out-of-vocabulary characters.
        may_follow: Optional predicate that restricts which pieces can be adjacent.
    """

    def __init__(
        self,
        pieces: RaggedArray,
        scores: np.ndarray,
        unk_id: int,
        may_follow: AdjacencyRule | None,
    ) -> None:
        self._longest = int(pieces.lengths.max())
        nonempty_ids = np.flatnonzero(pieces.lengths)
        keys = np.zeros(len(pieces), np.uint64)
        for length, hashes in ngram_hashes(pieces.values, self._longest):
            keys[pieces.lengths == length] = hashes[
                pieces.starts[pieces.lengths == length]
            ]
        self._keys = SortedHashIndex(keys[nonempty_ids])
        self._ids = np.append(nonempty_ids, MISSING).astype(np.int32)
        self._lengths = np.maximum(pieces.lengths, 1)
        self._scores = np.append(scores, -np.inf)
        self._unknown = unk_id
        self._may_follow = may_follow

    def segment(self, words: RaggedArray) -> np.ndarray:
        """Return the id of the piece ending at each code point of ``words``, or ``MISSING``."""
        piece_ids = np.empty(len(words.values), np.int32)
        order = np.argsort(words.lengths, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(words.lengths[order]))
        for length_group in np.split(order, group_starts)[1:]:
            positions = np.arange(words.lengths[length_group[0]])[:, None]
            for batch in slice_by_size(
                words.lengths[length_group], _CHARACTERS_PER_GROUP
            ):
                indices = words.starts[length_group[batch]] + positions
                piece_ids[indices] = self._follow_back(
                    self._last_pieces(words.values[indices])
                )
        return piece_ids

    def _last_pieces(self, characters: np.ndarray) -> np.ndarray:
        """Compute backpointers: the best segmentation's last piece, per prefix length and word."""
        length, count = characters.shape
        word_idx = np.arange(count)
        best = np.zeros((length + 1, count))
        backptr = np.full((length + 1, count), MISSING, np.int32)
        for end, candidates in enumerate(self._pieces_ending(characters), 1):
            starts = slice(end - len(candidates), end)
            path_scores = best[starts] + self._scores[candidates]
            if self._may_follow is not None:
                active = np.flatnonzero(
                    (path_scores > -np.inf) & (backptr[starts] != MISSING)
                )
                allowed = self._may_follow(
                    backptr[starts].ravel()[active], candidates.ravel()[active]
                )
                path_scores.ravel()[active[~allowed]] = -np.inf
            best_idx = path_scores.argmax(axis=0)
            best[end], backptr[end] = (
                path_scores[best_idx, word_idx],
                candidates[best_idx, word_idx],
            )
        return backptr

    def _pieces_ending(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the candidate pieces ending at each position of each word, longest first."""
        max_length = min(self._longest, len(characters))
        for start in range(0, len(characters), _POSITIONS_PER_PROBE):
            overlap = min(start, max_length - 1)
            window = characters[start - overlap : start + _POSITIONS_PER_PROBE]
            lattice = np.full(
                (len(window), max_length, window.shape[1]), MISSING, np.int32
            )
            for length, hashes in ngram_hashes(window, max_length):
                piece_ids = self._ids[self._keys.find(hashes.ravel())]
                lattice[length - 1 :, -length] = piece_ids.reshape(hashes.shape)
            lattice[:, -1][lattice[:, -1] == MISSING] = self._unknown
            for position in range(overlap, len(window)):
                yield lattice[position, -position - 1 :]

    def _follow_back(self, backptr: np.ndarray) -> np.ndarray:
        best_path = np.full_like(backptr, MISSING)
        word_idx = np.arange(backptr.shape[1])
        ends = np.full(len(word_idx), len(backptr) - 1)
        while len(word_idx):
            best_path[ends, word_idx] = pieces = backptr[ends, word_idx]
            ends = ends - self._lengths[pieces]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return best_path[1:]
