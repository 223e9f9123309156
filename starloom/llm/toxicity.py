"""A bag-of-subwords toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each word is represented by itself and its character n-grams. Their embeddings are averaged over the
text and fed to a linear softmax layer, which is trained jointly with the embeddings. An unseen
misspelling still shares n-grams, and therefore embeddings, with the original word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import batched_udf, sanitize_utf8
from starloom.llm.hashing import MISSING, ngram_hashes, mix64, top_bits
from starloom.llm.ragged import (
    RaggedArray,
    run_start_mask,
    ranges,
    slice_by_size,
    find_word_spans,
)
from starloom.llm.sampling import stratified_sample

_BUCKET_BITS = 21
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# An informative subword makes up about 1% of its text, so its embedding must grow 100x faster.
_MAX_STEP_SCALE = 100.0

# Caps the number of (sample text, selected subword) pairs to bound training memory and time.
_MAX_FREQUENCY_ENTRIES = 2**22


class ToxicityModel:
    """Embedding ``vectors`` for the subword hash ``buckets``, plus softmax ``weights`` and ``bias``.

    All other subwords have a zero embedding. Class 1 is toxic.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        vectors: np.ndarray,
        weights: np.ndarray,
        bias: np.ndarray,
    ) -> None:
        self.buckets = buckets
        self.vectors = vectors
        self.weights = weights
        self.bias = bias

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        # Averaging commutes with the linear layer, so each vector is reduced to its log odds first.
        bucket_logits = np.zeros(2**_BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = _log_odds(self.vectors @ self.weights)
        bags, words = _extract_subwords(texts)
        word_logits = RaggedArray(
            bucket_logits[bags.values].astype(float), bags.offsets
        ).sums()
        totals = RaggedArray(word_logits[words.values], words.offsets).sums()
        counts = RaggedArray(bags.lengths[words.values], words.offsets).sums()
        scores = _sigmoid(totals / np.maximum(counts, 1) + _log_odds(self.bias))
        return pa.array(np.where(counts > 0, scores, 0.0))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8000,
    max_bytes: int = 2**25,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids, null labels and empty texts are excluded, and texts are deduplicated per label.

    Args:
        max_rows: Maximum number of training texts, split evenly between the two classes.
        max_bytes: Maximum total size of the training texts in bytes.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = stratified_sample(
        documents, labels.where("label IN (0, 1)"), max_rows, max_bytes
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy()
    )


def fit_toxicity_model(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    subwords: int = 2**13,
    dimensions: int = 8,
    steps: int = 150,
    learning_rate: float = 0.1,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with a class-balanced cross-entropy loss.

    Only the most informative ``subwords`` get an embedding, and each one's step size is scaled by
    its feature score. Otherwise the model would overfit to the rare words of a few toxic texts,
    which predict their labels as well as insults do. With fewer than two classes, only the bias is
    fitted.
    """
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        bias = np.log(class_sizes + [1.0, 0.5])
        return ToxicityModel(np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), bias)
    buckets, scores = _select_informative_subwords(texts, labels, subwords)
    step_scale = _MAX_STEP_SCALE * np.sqrt(scores / scores.max(initial=0))[:, None]
    rows, columns, freqs = _selected_subword_frequencies(buckets, texts)

    rng = np.random.default_rng(0)
    raw_vectors = rng.normal(0, 0.01, (len(buckets), dimensions))
    weights = rng.normal(0, 0.3, (dimensions, 2))
    bias = np.zeros(2)
    optimiser = _Adam([raw_vectors, weights, bias], learning_rate)
    decay = penalty / len(labels)
    for _ in range(steps):
        vectors = raw_vectors * step_scale
        logits = np.bincount(
            rows, _log_odds(vectors @ weights)[columns] * freqs, len(labels)
        )
        errors = (_sigmoid(logits + _log_odds(bias)) - labels) / (
            2 * class_sizes[labels]
        )
        subword_grads = np.outer(
            np.bincount(columns, errors[rows] * freqs, len(buckets)), [-1, 1]
        )
        optimiser.step(
            subword_grads @ weights.T * step_scale + decay * raw_vectors,
            vectors.T @ subword_grads + decay * weights,
            errors.sum() * np.array([-1, 1]),
        )
    return ToxicityModel(buckets, raw_vectors * step_scale, weights, bias)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
    return batched_udf(model.score, "double", 2**21)(sanitize_utf8(text))


class _Adam:
    """Adam optimiser that updates parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float) -> None:
        self._state = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._rate = learning_rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8
            param -= self._rate * exp_avg / (1 - 0.9**self._steps) / denominator


def _log_odds(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to the probability of class 1, equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _select_informative_subwords(
    texts: pa.Array, labels: np.ndarray, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-scoring buckets and their feature scores.

    A score is the G statistic times the absolute log ratio of the per-class occurrence rates.
    """
    doc_freq = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for rows, buckets, _ in _subword_frequencies(texts):
        np.add.at(doc_freq.ravel(), labels[rows] << _BUCKET_BITS | buckets, np.int32(1))
    seen_buckets = np.flatnonzero(doc_freq.any(axis=0))
    doc_freq = doc_freq[:, seen_buckets]
    sizes = np.bincount(labels)[:, None]
    rate = doc_freq.sum(axis=0) / sizes.sum()

    def deviance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        return 2 * (observed * np.log(ratio)).sum(axis=0)

    g_statistic = deviance(doc_freq, sizes * rate) + deviance(
        sizes - doc_freq, sizes * (1 - rate)
    )
    scores = g_statistic * np.abs(_log_odds(np.log((doc_freq + rate) / (sizes + 1)).T))
    selected = np.argsort(-scores, kind="stable")[
        : min(max_subwords, np.count_nonzero(scores > 0))
    ]
    selected = selected[
        np.cumsum(doc_freq.sum(axis=0)[selected]) <= _MAX_FREQUENCY_ENTRIES
    ]
    return seen_buckets[selected], scores[selected]


def _selected_subword_frequencies(
    buckets: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    """Return ``_subword_frequencies`` filtered to ``buckets``, replacing each with its index."""
    bucket_to_index = np.full(2**_BUCKET_BITS, MISSING, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    batches = []
    for rows, batch_buckets, freqs in _subword_frequencies(texts):
        selected = np.flatnonzero(bucket_to_index[batch_buckets] != MISSING)
        batches.append(
            (rows[selected], bucket_to_index[batch_buckets[selected]], freqs[selected])
        )
    return [np.concatenate(column) for column in zip(*batches)]


def _extract_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the subword buckets of each distinct word, and each text as word indices."""
    data = RaggedArray.of_bytes(pc.utf8_lower(texts))
    is_word = _IS_WORD_BYTE[data.values]
    _, lengths, word_offsets = find_word_spans(data, is_word)
    distinct, word_ids = RaggedArray.of_lengths(
        data.values[is_word], lengths
    ).distinct()
    delimited = pc.binary_join_element_wise(
        "<", distinct.to_binary().cast(pa.string()), ">", ""
    )
    words = RaggedArray.of_code_points(delimited)

    # One row per character: the n-grams starting there, plus the whole word at its first character.
    positions = ranges(np.zeros_like(words.starts), words.lengths)
    remaining_chars = np.repeat(words.lengths, words.lengths) - positions
    buckets = np.full(
        (len(positions), _LONGEST_GRAM - _SHORTEST_GRAM + 2), MISSING, np.int32
    )
    for n, hashes in ngram_hashes(words.values, _LONGEST_GRAM):
        if n >= _SHORTEST_GRAM:
            valid_starts = np.flatnonzero(remaining_chars >= n)
            buckets[valid_starts, n - _SHORTEST_GRAM] = top_bits(
                hashes[valid_starts], _BUCKET_BITS
            )
    char_hashes = mix64(positions.astype(np.uint64) << np.uint64(32) | words.values)
    buckets[words.starts, -1] = top_bits(
        RaggedArray(char_hashes, words.offsets).sums(), _BUCKET_BITS
    )
    bags = RaggedArray(buckets.ravel(), words.offsets * buckets.shape[1])
    return bags.where(bags.values != MISSING), RaggedArray(word_ids, word_offsets)


def _subword_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, bucket, relative frequency among the text's subwords)."""
    for batch in slice_by_size(pc.binary_length(texts).to_numpy(), 2**19):
        bags, words = _extract_subwords(texts[batch])
        subwords = bags.take(words.values).joined(words.offsets)
        packed_keys = np.sort(subwords.rows() << _BUCKET_BITS | subwords.values)
        run_starts = np.flatnonzero(run_start_mask(packed_keys))
        rows, buckets = np.divmod(packed_keys[run_starts], 2**_BUCKET_BITS)
        counts = np.diff(run_starts, append=len(packed_keys))
        yield batch.start + rows, buckets, counts / subwords.lengths[rows]
