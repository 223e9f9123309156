"""Byte-level BPE token counts and ids that match the output of the tokenizers library.

Each task splits a batch of texts into pre-tokens, stores the distinct ones in a ragged array, and
applies vectorised BPE merges to them. No shuffle is needed.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starloom.llm.batches import batched_udf, sanitize_utf8
from starloom.llm.merges import MergeRules
from starloom.llm.pretokens import PreTokenizer
from starloom.llm.ragged import RaggedArray, ranges

# Most words in a large batch are duplicates, and each distinct word is merged only once.
BATCH_BYTES = 2**22

# Bytes that map to themselves in a vocabulary file. The rest map sequentially from U+0100.
_PRINTABLE_RANGES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


def resolve_tokenizer_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"] if folder is None else folder) / name


class ByteTokenizer:
    """A byte-level BPE from a ``tokenizer.json``, which only the submitting process has to see.

    No begin or end token is added. The strings of added tokens inside a text become those tokens.
    """

    def __init__(self, path: str | os.PathLike) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], int
        ).reshape(-1, 3)
        self._merges = MergeRules(*rules.T, ranks=np.arange(len(rules)))
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _bytes_to_unicode()], np.int32
        )
        self._pre_tokenizer = PreTokenizer()
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._added = {token["content"].encode(): token["id"] for token in added_tokens}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        tokens, words = self._tokenize(RaggedArray.of_bytes(texts))
        return pa.array(RaggedArray(tokens.lengths[words.values], words.offsets).sums())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        tokens, words = self._tokenize(RaggedArray.of_bytes(texts))
        return tokens.take(words.values).joined(words.offsets)

    def _tokenize(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the token ids of each distinct pre-token, and each text as pre-token indices."""
        starts, ends, added_ids = self._added_tokens(texts)
        boundaries = np.sort(np.concatenate([texts.offsets, starts, ends]))
        is_start = self._pre_tokenizer.starts(RaggedArray(texts.values, boundaries))
        is_start[ranges(starts + 1, ends - starts - 1)] = False
        words, word_offsets = texts.split(is_start)

        distinct, word_ids = words.distinct()
        tokens = self._merges.apply(
            RaggedArray(self._byte_ids[distinct.values], distinct.offsets)
        )
        word_ids[np.searchsorted(words.starts, starts)] = len(tokens) + np.arange(
            len(starts)
        )
        lengths = np.append(tokens.lengths, np.ones_like(starts))
        tokens = RaggedArray.of_lengths(
            np.append(tokens.values, added_ids.astype(np.int32)), lengths
        )
        return tokens, RaggedArray(word_ids, word_offsets)

    def _added_tokens(self, texts: RaggedArray) -> np.ndarray:
        """Return the starts, ends and ids of added tokens, using leftmost-longest matching."""
        pattern = re.compile(b"|".join(map(re.escape, self._added)) or b"(?!)")
        data = texts.values.tobytes()
        matches = [
            (*match.span(), self._added[match[0]])
            for start, end in zip(texts.starts.tolist(), texts.ends.tolist())
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def token_count(text: Column | str, tokenizer: ByteTokenizer) -> Column:
    """Count the tokens in a text, without truncation. Null is treated as empty and returns 0."""
    return batched_udf(tokenizer.count, "long", BATCH_BYTES)(sanitize_utf8(text))


def token_ids(text: Column | str, tokenizer: ByteTokenizer) -> Column:
    """Encode a text as token ids, without truncation. Null returns an empty array."""
    encode = batched_udf(
        lambda texts: tokenizer.encode(texts).to_lists(), "array<int>", BATCH_BYTES
    )
    return encode(sanitize_utf8(text))


def _bytes_to_unicode() -> list[str]:
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if any(byte in span for span in _PRINTABLE_RANGES)
            else next(substitutes)
        )
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without normalising or affixes, is supported"
        )
