import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs, language
from starloom.llm.language import (
    identify_language,
    filter_known_languages,
    train_language_model,
)
from starloom.llm.sampling import stratified_sample
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_extra_columns,
)
from tests.support import evaluate, get_physical_plan

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiktrs", "bb": "aeomnls", "cc": "aéuüktm"}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    labels = list(ALPHABETS) * 30
    rows = [
        (n, generate_text(n, 100, ALPHABETS[label]), label)
        for n, label in enumerate(labels)
    ]
    invalid_rows = [
        (None, "no id", "dd"),
        (100, None, "ee"),
        (101, "123", "ff"),
        (102, "no label", None),
    ]
    return train_language_model(
        with_extra_columns(
            spark.createDataFrame(rows * 2 + invalid_rows, SCHEMA), "label"
        )
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["the cat", "The the hat", "chat été", "z"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:3]] for a in ngrams
    ]
    landmarks = language._Landmarks(
        language._normalize_texts(pa.array(texts[:3])), longest_gram=3
    )
    assert np.allclose(
        landmarks.kernel(language._normalize_texts(pa.array(texts))), expected
    )


def test_identifies_language_of_unseen_short_and_long_texts(spark, model):
    labels = list(ALPHABETS) * 3
    texts = [
        generate_text(500, (8, 200, 30_000)[n // 3], ALPHABETS[label])
        for n, label in enumerate(labels)
    ]
    predictions = evaluate(spark, identify_language("value", model), texts)
    assert model.languages == tuple(ALPHABETS)
    assert [row.lang for row in predictions] == labels and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = generate_text(1, 3000, ALPHABETS["aa"]) + generate_text(
        2, 6000, ALPHABETS["bb"]
    )
    (prediction,) = evaluate(spark, identify_language("value", model), [text])
    assert prediction == ("bb", pytest.approx(2 / 3, abs=0.1))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate(spark, identify_language("value", model), EDGE_CASE_TEXTS)
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions):
        assert (prediction == ("und", 0)) != any(map(str.isalpha, text or ""))
        assert 0 <= prediction.score <= 1


def test_filter_preserves_known_language_rows_and_evaluates_udf_once(spark, model):
    known_text = generate_text(900, 30, ALPHABETS["cc"])
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, None),
        (3, "42!"),
        (4, generate_text(1, 99, "жщюя")),
    ]
    filtered_df = filter_known_languages(
        with_extra_columns(documents(spark, rows), "found", "given"), model
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df) == [
        (*row, "found", "given") for row in rows[:3]
    ]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert (
        evaluate(spark, identify_language("value", empty_model), ["text", None])
        == [("und", 0)] * 2
    )
    rows = [(1, "text"), (2, "42"), (3, None)]
    assert (
        collect_sorted_rows(filter_known_languages(documents(spark, rows), empty_model))
        == rows[:1]
    )


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, f"{n:010}", "rare" if n < 20 else "common") for n in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string")
    row_limited_sample = stratified_sample(df, df, max_rows=100, max_bytes=10**6)
    assert (
        sorted(row_limited_sample["label"].to_pylist())
        == ["common"] * 50 + ["rare"] * 20
    )
    assert (
        stratified_sample(df.repartition(5), df.repartition(3), 100, 10**6)
        == row_limited_sample
    )
    assert len(stratified_sample(df, df, max_rows=100, max_bytes=200)) == 20


def test_languages_job_is_accurate_on_held_out_documents(spark, samples):
    true_labels = stored(samples / "sf0.01", "documents", "lang")
    rows = jobs.languages(spark, str(samples / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
