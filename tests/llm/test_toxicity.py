import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs, toxicity
from starloom.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_extra_columns,
)
from tests.support import evaluate

# Made-up words that stand in for real insults.
INSULTS = ("grumblewort", "snarfblatt", "wozzlehead")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, word):
    return (
        f"{generate_text(seed, 20)} {word}, {generate_text(-seed, 20, 'bcdfghaeiou')}"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            n,
            generate_toxic_text(
                n, INSULTS[n % 3] if n % 4 == 0 else generate_text(n, 1)
            ),
        )
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    docs += [(None, "no id"), (300, None), (301, "no label"), (302, "..."), docs[0]]
    labels += [(None, 1), (300, 1), (301, None), (302, 0), (999, 1), labels[0]]
    docs = documents(spark, docs)
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return train_toxicity_model(
        with_extra_columns(docs, "toxic", "rank"), with_extra_columns(labels, "text")
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    toxic_words = [
        *INSULTS,
        "GRUMBLEWORTS",
        "snarfblattt",
        "wozzleheads",
        "grumblewor7",
        "ssnarfblatt",
    ]
    texts = [
        generate_toxic_text(1000 + n, word)
        for n, word in enumerate([*toxic_words, *generate_text(7, 30).split()])
    ]
    scores = evaluate(spark, toxicity_score("value", model), texts)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_words) + [
        False
    ] * 30


def test_score_matches_softmax_classifier_on_mean_subword_embedding(model):
    texts = pa.array([generate_toxic_text(1, INSULTS[0])])
    subword_bags, words = toxicity._extract_subwords(texts)
    embeddings = dict(zip(model.buckets, model.vectors))
    zero_vector = np.zeros(model.vectors.shape[1])
    mean = np.mean(
        [
            embeddings.get(bucket, zero_vector)
            for bucket in subword_bags.take(words.values).values
        ],
        axis=0,
    )
    exp_logits = np.exp(mean @ model.weights + model.bias)
    assert model.score(texts).to_pylist() == [
        pytest.approx(exp_logits[1] / exp_logits.sum())
    ]


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + f" {INSULTS[0]}" * 5000]
    *edge_case_scores, clean_score, toxic_score = evaluate(
        spark, toxicity_score("value", model), texts
    )
    assert edge_case_scores[:4] == [0] * 4 and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1)]])
def test_uninformative_labels_produce_constant_score(spark, labels):
    docs_df = documents(spark, [(1, "same text"), (2, "same text")])
    constant_model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    seen_score, unseen_score = evaluate(
        spark, toxicity_score("value", constant_model), ["same text", "other words"]
    )
    assert seen_score == unseen_score <= 0.5


def test_report_meets_f1_threshold_on_held_out_documents(spark, samples):
    labels = stored(samples / "sf0.1", "labels", "toxic")
    rows = jobs.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / np.sum(pairs) > 0.9
