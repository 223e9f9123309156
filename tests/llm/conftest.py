"""Fixtures for the project and reference tokenizers, and for forcing large-corpus query plans."""

import pytest
from tokenizers import Tokenizer

from starloom.llm import staging
from starloom.llm.jobs import BYTE_VOCABULARY
from starloom.llm.tokens import ByteTokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> ByteTokenizer:
    return ByteTokenizer(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that computes reference token ids with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcasting so that every join that scales with the corpus uses a shuffle."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "MAX_BROADCAST_RECORDS", -1)
