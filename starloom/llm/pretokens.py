r"""Vectorised pre-tokenization for byte-level tokenizers.

Produces the same boundaries as the regex
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
using rules on adjacent characters.
"""

from __future__ import annotations

import numpy as np
from tokenizers import pre_tokenizers

from starloom.llm.ragged import RaggedArray, run_start_mask

# Contraction suffixes that follow the apostrophe in the regex.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


class PreTokenizer:
    """Finds pre-token boundaries, caching the class of each character it encounters."""

    def __init__(self) -> None:
        self._classes = np.zeros(0x110000, np.uint8)
        self._ascii_classes = (
            self._classes_of(np.arange(128)).tobytes().ljust(256, b"\0")
        )

    def starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of the first byte of each pre-token in the UTF-8 texts."""
        data = texts.values
        is_text_boundary = np.zeros(len(data) + 3, bool)
        is_text_boundary[texts.offsets] = True
        classes = self._byte_classes(data)
        is_start = is_text_boundary.copy()
        is_start[: len(data)] |= run_start_mask(classes)

        # The last whitespace character before a word is a separate pre-token, unless it is an ASCII
        # space, which becomes the word's prefix.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1 : len(data)]
        )
        is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        is_start[_find_char_starts(data, last_spaces)] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_start[apostrophes]]
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start[: len(data)]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, using ``tokenizers`` on cache misses to match its Unicode version."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_points]


def _find_char_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start of the UTF-8 character containing each byte offset."""
    while (is_continuation := data[offsets] & 0xC0 == 0x80).any():
        offsets = offsets - is_continuation
    return offsets
