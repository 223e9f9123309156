import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starloom.llm import jobs
from starloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from starloom.llm.tokens import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, random_texts, stored
from tests.support import evaluate

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 5000),
    "<s> <unk> <0x41> </s>",
    *random_texts(
        [*"aeinst -=*.\n1é語\U000f0000", "   ", "the", "--"], count=2000, longest=25
    ),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


def test_bpe_encoding_matches_sentencepiece(spark, model, library):
    texts = [*TEXTS, "▁a ▁ b▁"]
    expected = library.encode([text or "" for text in texts])
    assert evaluate(spark, encode_pieces("value", model), texts) == expected


def test_encode_decode_round_trip(spark, model):
    round_trip = decode_pieces(encode_pieces("value", model), model)
    assert evaluate(spark, round_trip, TEXTS) == [text or "" for text in TEXTS]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_matches_sentencepiece(
    spark, path, tmp_path, byte_fallback
):
    # Reuse the vocabulary with synthetic scores. The scores are integers so that ties are exact.
    unigram = ModelProto.FromString(path.read_bytes())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.trainer_spec.byte_fallback = byte_fallback
    unigram.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    for piece_id, piece in enumerate(unigram.pieces):
        piece.score = -3 - piece_id % 7
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())

    processor = SentencePieceProcessor(model_proto=unigram.SerializeToString())
    actual = evaluate(
        spark, encode_pieces("value", PieceModel(tmp_path / "unigram.model")), TEXTS
    )
    assert actual == processor.encode([text or "" for text in TEXTS])


def test_decodes_control_unknown_and_invalid_ids(spark, model, library):
    valid_ids = [
        [],
        [1, 272, 272, 2],
        [0, 272],
        [272, 3 + 0xFF, 262],
        [3 + 0x20, 272],
        [259, 272],
    ]
    actual = evaluate(
        spark,
        decode_pieces("value", model),
        [*valid_ids, None, [None, -1]],
        "array<int>",
    )
    assert actual == [*map(library.decode, valid_ids), "", library.decode([0, 0])]


def test_rejects_models_with_character_normalization(path, tmp_path):
    model_proto = ModelProto.FromString(path.read_bytes())
    model_proto.normalizer_spec.precompiled_charsmap = b"made up"
    (tmp_path / "other.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="character maps"):
        PieceModel(tmp_path / "other.model")


def test_report_encodes_and_decodes_every_document(spark, samples, library):
    texts = sorted(stored(samples / "sf0.001", "documents", "text").items())
    report_df = jobs.piece_encodings(spark, str(samples / "sf0.001"))
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert collect_sorted_rows(report_df, "doc_id", "ids", "round_trip") == expected
