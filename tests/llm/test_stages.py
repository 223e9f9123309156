"""Tests for the pipeline from raw documents to sequences. All texts and addresses are synthetic."""

import re

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from starloom.llm.__main__ import main
from starloom.llm.stages import run_stages
from tests.compare import in_order, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_extra_columns
from tests.test_readme import README

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ("found", "fingerprint", "kept", "spans", "length", "given")


def generate_latin_text(seed, num_words=60):
    return generate_text(seed, num_words, "aeiomnrst")


def write_documents(spark, data_dir, texts):
    rows = [
        (doc_id, text, None if doc_id in (3, 20) else "la", None, text and len(text))
        for doc_id, text in texts
    ]
    df = with_extra_columns(spark.createDataFrame(rows, SCHEMA), *EXTRA_COLUMNS)
    df.write.parquet(str(data_dir / "documents.parquet"))
    return df.dtypes


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, true_ids):
    shared_text = generate_latin_text(100)
    clean = [(n, generate_latin_text(n)) for n in range(10)] + [
        (10, generate_latin_text(10, 30_000))
    ]
    first_occurrence = (11, f"{generate_latin_text(11)}|{shared_text}|")
    second_occurrence = (12, f"{generate_latin_text(12)}:{shared_text}:")
    pii_doc = (13, f"{generate_latin_text(13)} ann@example.org.")
    shared_only_doc = (14, shared_text)
    unique = [*clean, first_occurrence, second_occurrence, pii_doc, shared_only_doc]
    duplicates = [
        clean[0],
        (15, generate_latin_text(1)),
        (16, generate_latin_text(2).upper()),
        (None, generate_latin_text(4)),
    ]
    non_latin = [(20, generate_text(1, 60, "жщюя")), (21, None), (22, "12 345")]
    expected_dtypes = write_documents(spark, tmp_path, unique + duplicates + non_latin)

    stage_inputs = []

    def capture_input(stage_fn):
        def wrapper(spark, docs_df, folder):
            assert docs_df.dtypes == expected_dtypes
            stage_inputs.append(collect_sorted_rows(docs_df))
            return stage_fn(spark, docs_df, folder)

        return wrapper

    packed_df = run_stages(
        spark,
        str(tmp_path),
        [(name, capture_input(stage_fn)) for name, stage_fn in STAGES],
    )
    deduplicated = [*clean, first_occurrence, (12, f"{generate_latin_text(12)}::")]
    redacted = [*deduplicated, (13, f"{generate_latin_text(13)} <EMAIL>.")]
    expected = [unique + duplicates, unique, [*deduplicated, pii_doc], redacted]
    assert [[row[:2] for row in rows] for rows in stage_inputs[1:]] == list(
        map(in_order, expected)
    )
    assert all(row[4:] == (len(row[1]), *EXTRA_COLUMNS) for row in stage_inputs[-1])

    token_ids_by_doc = {}
    for doc_id, _, data in collect_sorted_rows(packed_df, "doc_id", "piece", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(data, "<u4"))
    assert token_ids_by_doc == {
        doc_id: [*true_ids(text), 0] for doc_id, text in redacted
    }


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0


def test_cli_writes_report(spark, tmp_path, capsys):
    write_documents(spark, tmp_path, [(1, "two words"), (2, None)])
    main(["token_counts", str(tmp_path), "--output", str(tmp_path / "counts")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "counts")), "n_tokens"
    ) == [(0,), (2,)]
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_readme_example_runs_unmodified(spark):
    *_, example = re.findall(
        r"```python\n(.*?)```", README.read_text("utf-8"), re.DOTALL
    )
    namespace = {"documents": documents(spark, [(1, "two words"), (2, "one")])}
    exec(example, namespace)
    assert collect_sorted_rows(namespace["sizes"], "tokens") == [(1,), (2,)]
    assert collect_sorted_rows(namespace["sequences"], "doc_ids", "lengths") == [
        ([1, 2], [3, 2])
    ]
