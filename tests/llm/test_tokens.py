import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.merges import MergeRules
from starloom.llm.ragged import RaggedArray
from starloom.llm.tokens import (
    ByteTokenizer,
    token_count,
    token_ids,
    resolve_tokenizer_path,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, random_texts, stored
from tests.support import evaluate, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *"ast'dm 1!\n　é٣",
    "  ",
    "'ll",
    "'re",
    "'v",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def test_token_ids_match_reference_on_whitespace_contractions_and_special_tokens(
    tokenizer, true_ids
):
    texts = random_texts(EDGE_CASE_FRAGMENTS, count=20_000, longest=10)
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(true_ids, texts)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text(), max_size=6))
def test_token_ids_match_reference_on_arbitrary_text(tokenizer, true_ids, texts):
    actual = tokenizer.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == list(map(true_ids, texts))


def test_tokenizes_edge_case_and_long_texts_without_truncation(
    spark, tokenizer, true_ids
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(1, 50_000),
        generate_text(2, 3000).replace(" ", ""),
        "=" * 99_999,
    ]
    expected = list(map(true_ids, texts))
    assert evaluate(spark, token_ids("value", tokenizer), texts) == expected
    assert evaluate(spark, token_count("value", tokenizer), texts) == list(
        map(len, expected)
    )


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, tokenizer, true_ids):
    # The synthetic input is deliberately invalid UTF-8.
    ids = token_ids(F.col("value").cast("string"), tokenizer)
    assert evaluate(spark, ids, [b"a\xffb"], "binary") == [true_ids("a�b")]


def test_merge_enabling_higher_priority_merge_applies_one_position_at_a_time():
    merges = MergeRules(*np.array([(2, 0, 3), (0, 1, 2)]).T, ranks=np.arange(2))
    assert merges.apply(
        RaggedArray.of_lengths(np.array([0, 1, 0, 1]), [4])
    ).values.tolist() == [3, 1]


def test_rejects_unsupported_tokenizers(tmp_path):
    definition = json.loads(
        resolve_tokenizer_path(jobs.BYTE_VOCABULARY).read_text("utf-8")
    )
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(definition | {"normalizer": {"type": "NFC"}}), "utf-8")
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(path)


def test_report_counts_tokens_for_every_document_without_shuffle(
    spark, samples, true_ids
):
    texts = sorted(stored(samples / "sf0.001", "documents", "text").items())
    counts = [
        (doc_id, len(text.encode()), len(true_ids(text))) for doc_id, text in texts
    ]
    report_df = jobs.token_counts(spark, str(samples / "sf0.001"))
    assert collect_sorted_rows(report_df) == [(*row, row[2] > 1024) for row in counts]
    assert "Exchange" not in get_physical_plan(report_df)
