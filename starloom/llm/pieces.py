"""SentencePiece encoding and decoding that matches the sentencepiece library's output.

Both unigram and BPE models are encoded with a Viterbi search. For a unigram model, the search picks
the highest-scoring segmentation. BPE scores are only merge ranks, so maximising their sum would not
reproduce the merge result. Instead, the search allows two pieces to be adjacent only if applying
BPE to their concatenation yields exactly those two pieces. The only segmentation that satisfies
this constraint is the BPE one (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starloom.llm.batches import batched_udf, make_struct_array, sanitize_utf8
from starloom.llm.hashing import MISSING, top_bits
from starloom.llm.merges import MergeRules, pair_keys
from starloom.llm.ragged import RaggedArray
from starloom.llm.viterbi import Segmenter

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_TABLE_BITS = 20
_BATCH_BYTES = 2**22
_PieceType = ModelProto.SentencePiece.Type


class PieceEncoder:
    """Encodes texts as token ids."""

    def __init__(
        self,
        segmenter: Segmenter,
        pieces: RaggedArray,
        unk_id: int,
        byte_ids: np.ndarray | None,
    ) -> None:
        self._segmenter = segmenter
        self._unknown = unk_id
        self._byte_ids = byte_ids
        piece_ids = pieces.rows()
        self._occurs_in_piece = np.zeros(2**_TABLE_BITS, bool)
        self._occurs_in_piece[
            _neighbour_slots(pieces.values)[piece_ids[1:] == piece_ids[:-1]]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode normalised texts, splitting them into words at boundaries no piece can span."""
        texts = RaggedArray.of_code_points(texts)
        is_start = np.ones(len(texts.values), bool)
        is_start[1:] = ~self._occurs_in_piece[_neighbour_slots(texts.values)]
        words, group_offsets = texts.split(is_start)
        unique_words, inverse = words.distinct()
        segmented = RaggedArray(
            self._segmenter.segment(unique_words), unique_words.offsets
        )
        ids = segmented.where(segmented.values != MISSING)
        if self._byte_ids is None:
            return self._with_fused_unknowns(
                ids.take(inverse).joined(group_offsets)
            ).to_lists()
        ids = self._with_bytes(
            ids, unique_words.values[segmented.values == self._unknown]
        )
        return ids.take(inverse).joined(group_offsets).to_lists()

    def _with_bytes(
        self, ids: RaggedArray, unknown_characters: np.ndarray
    ) -> RaggedArray:
        """Replace each unknown character with its UTF-8 byte fallback tokens."""
        is_unknown = ids.values == self._unknown
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], unknown_characters
        )
        utf8_bytes = unknown_characters.tobytes().decode("utf-32-le").encode()
        values = np.repeat(ids.values, token_counts)
        values[values == self._unknown] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return RaggedArray.of_lengths(values, token_counts).joined(ids.offsets)

    def _with_fused_unknowns(self, ids: RaggedArray) -> RaggedArray:
        keep_mask = (ids.values != self._unknown) | (
            np.roll(ids.values, 1) != self._unknown
        )
        keep_mask[ids.starts[ids.lengths > 0]] = True
        return ids.where(keep_mask)


class PieceDecoder:
    """Decodes token ids to text bytes."""

    def __init__(
        self, piece_bytes: RaggedArray, unk_id: int, is_prefixed: np.ndarray
    ) -> None:
        self._surfaces = piece_bytes
        self._unknown = unk_id
        self._is_prefixed = is_prefixed

    def decode(self, id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().fill_null(MISSING).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(self._surfaces)), values, self._unknown
        )
        ids = RaggedArray.of_lengths(
            values, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = ids.where(self._surfaces.lengths[values] > 0)
        texts = self._surfaces.take(ids.values).joined(ids.offsets)
        # Strip the dummy prefix space added during encoding.
        keep_mask = np.ones(len(texts.values), bool)
        is_nonempty = ids.lengths > 0
        keep_mask[texts.starts[is_nonempty]] = ~self._is_prefixed[
            ids.values[ids.starts[is_nonempty]]
        ]
        return texts.where(keep_mask).to_binary()


class PieceModel:
    """A unigram or BPE model. Only the submitting process needs access to the ``.model`` file."""

    def __init__(self, path: str | os.PathLike) -> None:
        model = ModelProto.FromString(Path(path).read_bytes())
        _check_supported(model)
        self._normalizer = model.normalizer_spec
        unk_id = [piece.type for piece in model.pieces].index(_PieceType.UNKNOWN)
        piece_texts = [
            piece.piece if piece.type == _PieceType.NORMAL else ""
            for piece in model.pieces
        ]
        scores = np.array([piece.score for piece in model.pieces])
        pieces = RaggedArray.of_code_points(pa.array(piece_texts))

        if model.trainer_spec.model_type == TrainerSpec.BPE:
            adjacency = _PieceAdjacency(piece_texts, scores, unk_id)
            segmenter = Segmenter(
                pieces, adjacency.scores(), unk_id, adjacency.may_follow
            )
        else:
            scores[unk_id] = scores[pieces.lengths > 0].min() - _UNKNOWN_PENALTY
            segmenter = Segmenter(pieces, scores, unk_id, None)
        byte_ids = None
        if model.trainer_spec.byte_fallback:
            vocab = {
                piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
            }
            byte_ids = np.array(
                [vocab[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
            )
        self.encoder = PieceEncoder(segmenter, pieces, unk_id, byte_ids)

        piece_bytes = RaggedArray.of_bytes(
            pa.array([_piece_to_bytes(piece, model) for piece in model.pieces])
        )
        is_prefixed = (
            np.char.startswith(piece_texts, _SPACE_MARK)
            & self._normalizer.add_dummy_prefix
        )
        self.decoder = PieceDecoder(piece_bytes, unk_id, is_prefixed)

    def normalised(self, text: Column) -> Column:
        """Apply the model's whitespace normalisation."""
        if self._normalizer.remove_extra_whitespaces:
            text = F.trim(F.regexp_replace(text, " +", " "))
        if self._normalizer.add_dummy_prefix:
            text = F.when(text != "", F.concat(F.lit(" "), text))
        return F.replace(text, F.lit(" "), F.lit(_SPACE_MARK))


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    encode_udf = batched_udf(model.encoder.encode, "array<int>", _BATCH_BYTES)
    return encode_udf(model.normalised(sanitize_utf8(text)))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text.

    With byte fallback, the round trip is lossless except that U+2581 becomes a space. A null list
    decodes to an empty string, and control pieces are skipped. Null or out-of-range ids decode as
    the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    return F.make_valid_utf8(
        batched_udf(model.decoder.decode, "binary", 2**18)(ids).cast("string")
    )


def encode_and_decode(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the text's token ``ids`` and their ``decoded`` UTF-8 bytes.

    Uses one Python worker per task, whereas chaining ``encode_pieces`` and ``decode_pieces`` uses
    two.
    """
    encoder, decoder = model.encoder, model.decoder

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return make_struct_array(ids=ids, decoded=decoder.decode(ids))

    round_trip_udf = batched_udf(
        round_trip, "ids array<int>, decoded binary", _BATCH_BYTES
    )
    return round_trip_udf(model.normalised(sanitize_utf8(text)))


class _PieceAdjacency:
    """Checks which pieces of a BPE model can be adjacent, caching recent results."""

    def __init__(self, piece_texts: list[str], scores: np.ndarray, unk_id: int) -> None:
        vocab = {text: piece_id for piece_id, text in enumerate(piece_texts) if text}
        rules = [
            (vocab[text[:split_at]], vocab[text[split_at:]], piece_id)
            for text, piece_id in vocab.items()
            for split_at in range(1, len(text))
            if text[:split_at] in vocab and text[split_at:] in vocab
        ]
        left, right, merged = np.array(rules, int).reshape(-1, 3).T
        self._merges = MergeRules(
            left, right, merged, np.unique_inverse(-scores[merged])[1]
        )
        char_ids = [
            [vocab.get(char, unk_id) for char in text] or [unk_id]
            for text in piece_texts
        ]
        self._spellings = RaggedArray.of_lists(pa.array(char_ids, pa.list_(pa.int32())))
        self._asked = self._answers = None

    def scores(self) -> np.ndarray:
        """Return 0 for each piece reachable by merging its own characters, otherwise ``-inf``."""
        return np.where(self._merges.apply(self._spellings).lengths == 1, 0, -np.inf)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._asked is None:
            self._asked = np.zeros(2**_TABLE_BITS, np.uint64)
            self._answers = np.zeros(2**_TABLE_BITS, bool)
        keys = pair_keys(left, right)
        slots = top_bits(keys, _TABLE_BITS)
        is_allowed = self._answers[slots]
        misses = np.flatnonzero(self._asked[slots] != keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            is_allowed[misses] = self._stay_apart(
                left[misses[first_indices]], right[misses[first_indices]]
            )[inverse]
            self._asked[slots[misses]] = keys[misses]
            cached = misses[self._asked[slots[misses]] == keys[misses]]
            self._answers[slots[cached]] = is_allowed[cached]
        return is_allowed

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        char_ids = self._spellings.take(np.column_stack([left, right]).ravel())
        merged = self._merges.apply(char_ids.joined(np.arange(0, len(char_ids) + 1, 2)))
        return (merged.lengths == 2) & (merged.values[merged.starts] == left)


def _neighbour_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters to a table slot. Latin pairs never collide."""
    return code_points[:-1] * np.uint32(1031) + code_points[1:] & np.uint32(
        2**_TABLE_BITS - 1
    )


def _piece_to_bytes(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == _PieceType.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        piece.piece.replace(_SPACE_MARK, " ").encode()
        if piece.type == _PieceType.NORMAL
        else b""
    )


def _check_supported(model: ModelProto) -> None:
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
        or model.normalizer_spec.precompiled_charsmap
        or not model.normalizer_spec.escape_whitespaces
        or any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(
            "only models without character maps or user-defined pieces are supported"
        )
