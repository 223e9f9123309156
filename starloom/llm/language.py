"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, and is
normalised to 1 for identical texts (Ionescu, Popescu and Cahill, 2014). Each language has a
one-vs-rest regression. These are solved in the span of a few landmark texts (the Nystrom method),
so neither model size nor prediction cost grows with the corpus.

Binary presence features ignore frequency, so a short quotation weighs as much as the long text
around it. Each text is therefore scored by passage, and the scores are averaged weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import batched_udf, make_struct_array, sanitize_utf8
from starloom.llm.hashing import MISSING, ngram_hashes, top_bits
from starloom.llm.ragged import RaggedArray, ranges, slice_by_size
from starloom.llm.rows import nest_columns, unnest_columns
from starloom.llm.sampling import stratified_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_HASH_BITS = 20
_PASSAGE_LENGTH = 512
_GROUP_SIZE = 2**13
_ROW_SIZE = 2**6
_EXCERPT_LENGTHS = (8, 16, 32, 64, 128)


class LanguageModel:
    """Language classifier with one weight per landmark n-gram and language.

    Each weight sums the coefficients of the landmarks that contain the n-gram. A passage's kernel
    values times the coefficients equal its presence vector times these weights, so one matrix
    product scores a batch of passages against all landmarks and languages.
    """

    def __init__(
        self,
        languages: Sequence[str],
        longest_gram: int,
        ngrams: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.languages = tuple(languages)
        self._longest_gram = longest_gram
        self._grams = ngrams
        self._weights = np.vstack([weights, np.zeros(len(languages))]).astype(
            np.float32
        )

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return raw scores per text and language: near 1 for the text's language, else near 0."""
        normalized = _normalize_texts(texts)
        ngram_index = _build_ngram_index(self._grams)
        passages, passage_offsets = _split_passages(normalized)
        batches = _ngram_presence_vectors(passages, self._longest_gram)
        scores = np.vstack(
            [
                presence @ self._weights[ngram_index[ngrams]]
                for ngrams, presence in batches
            ]
        )
        weighted_sums = np.add.reduceat(
            scores * passages.lengths[:, None], passage_offsets[:-1]
        )
        return weighted_sums / normalized.lengths[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's top language and its score, clipped to [0, 1]."""
        scores = np.hstack([self.outputs(texts), np.full((len(texts), 1), -np.inf)])
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        class_ids = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        top_scores = scores[np.arange(len(texts)), class_ids].clip(0, 1)
        return make_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            score=top_scores,
        )


def train_language_model(
    documents: DataFrame,
    *,
    longest_gram: int = 4,
    n_landmarks: int = 512,
    l2_penalty: float = 1e-4,
    max_rows: int = 4000,
    max_bytes: int = 2**22,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Args:
        longest_gram: Maximum n-gram length. The kernel uses all lengths from 1 up to this.
        n_landmarks: Number of landmark texts that span the solution. Allow a few dozen per language.
        l2_penalty: Ridge penalty on the solution's norm, relative to the mean squared error.
        max_rows: Maximum number of training texts, split equally across languages.
        max_bytes: Maximum total size of the training texts.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = stratified_sample(documents, labels, max_rows, max_bytes)
    sample = sample.filter(
        pc.match_substring_regex(sample["text"], _LETTER_PATTERN)
    ).to_pydict()
    return fit_language_model(
        sample["text"], sample["label"], longest_gram, n_landmarks, l2_penalty
    )


def fit_language_model(
    texts: list[str],
    labels: list[str],
    longest_gram: int,
    n_landmarks: int,
    l2_penalty: float,
) -> LanguageModel:
    """Fit the regressions on a sample, using its first ``n_landmarks`` texts as landmarks.

    Training uses every passage of every text, plus short excerpts. Full passages contain nearly all
    common n-grams, so a model trained only on them would not generalise to texts of a few words.
    """
    languages, class_ids = np.unique(labels, return_inverse=True)
    if not texts:
        return LanguageModel([], longest_gram, np.zeros(0, int), np.zeros((0, 0)))
    landmark_texts = _normalize_texts(pa.array(texts[:n_landmarks]))
    basis = _Landmarks(landmark_texts, longest_gram)
    passages, passage_offsets = _split_passages(
        _normalize_texts(pa.array(texts + _sample_excerpts(texts)))
    )
    targets = np.eye(len(languages))[
        np.repeat(np.tile(class_ids, 2), np.diff(passage_offsets))
    ]
    kernel = basis.kernel(passages)
    system_matrix = kernel.T @ kernel + l2_penalty * len(kernel) * basis.kernel(
        landmark_texts
    )
    coefficients = np.linalg.lstsq(system_matrix, kernel.T @ targets, rcond=1e-10)[0]
    return LanguageModel(
        languages.tolist(), longest_gram, basis.grams, basis.blend(coefficients)
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the whole text's most likely ``lang`` and a ``score`` from 0 to 1.

    The score is low for text that resembles none of the training languages. Ties go to the language
    that sorts first. Null texts and texts without letters get ``und`` and 0, as does every text if
    the model had no training data.
    """
    return batched_udf(model.predict, "lang string, score double")(sanitize_utf8(text))


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.15
) -> DataFrame:
    """Return the rows whose text contains letters and scores at least ``min_score``, unchanged.

    The default threshold accepts single words in a known language but rejects unknown scripts. If
    the model had no training data, only texts without letters are filtered out.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(_LETTER_PATTERN))
    scored_df = nest_columns(documents, found=identify_language("text", model))
    is_known = (F.col("found.lang") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return unnest_columns(scored_df.where(is_known))


class _Landmarks:
    """Bit-packed matrix of which n-grams occur in each landmark text."""

    def __init__(self, texts: RaggedArray, longest_gram: int) -> None:
        self._longest_gram = longest_gram
        ngram_sets = [
            ngrams[row > 0]
            for ngrams, rows in _ngram_presence_vectors(texts, longest_gram)
            for row in rows
        ]
        self.grams = np.unique(np.concatenate(ngram_sets))
        self._numbers = _build_ngram_index(self.grams)
        self._held = [self._numbers[ngrams] for ngrams in ngram_sets]
        self._scales = np.array([len(ngrams) ** -0.5 for ngrams in ngram_sets])
        self._bits = np.zeros((len(self.grams) + 1, -(-len(ngram_sets) // 8)), np.uint8)
        for landmark, ngram_ids in enumerate(self._held):
            self._bits[ngram_ids, landmark // 8] |= 0x80 >> landmark % 8

    def kernel(self, texts: RaggedArray) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        products = []
        for ngrams, presence in _ngram_presence_vectors(texts, self._longest_gram):
            landmark_presence = np.unpackbits(
                self._bits[self._numbers[ngrams]], axis=1, count=len(self._held)
            )
            products.append(presence @ landmark_presence.astype(np.float32))
        return np.vstack(products) * self._scales

    def blend(self, coefficients: np.ndarray) -> np.ndarray:
        """Sum the landmarks' normalised presence vectors, weighted by per-language coefficients."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for ngram_ids, scale, landmark_coefficients in zip(
            self._held, self._scales, coefficients
        ):
            weights[ngram_ids] += scale * landmark_coefficients
        return weights


def _ngram_presence_vectors(
    texts: RaggedArray, longest_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's distinct n-gram hashes and an L2-normalised presence vector per text."""
    column_index = np.empty(2**_NGRAM_HASH_BITS, np.int32)
    for batch_slice in slice_by_size(texts.lengths + _ROW_SIZE, _GROUP_SIZE):
        batch = texts[batch_slice]
        rows, text_ids, buckets = batch.rows(), [], []
        for n, hashes in ngram_hashes(batch.values, longest_gram):
            inside_text = rows[: len(hashes)] == rows[n - 1 :]
            text_ids.append(rows[n - 1 :][inside_text])
            buckets.append(top_bits(hashes[inside_text], _NGRAM_HASH_BITS))
        text_ids = np.concatenate(text_ids)
        buckets = np.concatenate(buckets)

        # Deduplicate without sorting: the table retains only one position per n-gram.
        column_index[buckets] = positions = np.arange(len(buckets), dtype=np.int32)
        ngrams = buckets.compress(column_index[buckets] == positions)
        column_index[ngrams] = positions[: len(ngrams)]
        presence = np.zeros((len(batch), len(ngrams)), np.float32)
        presence.ravel()[text_ids * len(ngrams) + column_index[buckets]] = 1
        yield ngrams, presence * presence.sum(axis=1, keepdims=True) ** -0.5


def _split_passages(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split each text evenly into passages, and return them with each text's passage offset."""
    counts = -(-texts.lengths // _PASSAGE_LENGTH)
    rows = np.repeat(np.arange(len(texts)), counts)
    passage_indices = ranges(np.zeros_like(counts), counts)
    is_start = np.zeros(len(texts.values), bool)
    is_start[
        texts.starts[rows] + passage_indices * texts.lengths[rows] // counts[rows]
    ] = True
    return texts.split(is_start)


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase and space-pad the texts, then collapse runs of ASCII non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    texts = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    texts = RaggedArray.of_code_points(texts)
    is_letter = (texts.values >= 0x80) | (texts.values >= ord("a")) & (
        texts.values <= ord("z")
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[texts.starts] = True
    return RaggedArray(
        np.where(is_letter, texts.values, ord(" ")), texts.offsets
    ).where(keep_mask)


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    index = np.full(2**_NGRAM_HASH_BITS, MISSING, np.int32)
    index[ngrams] = np.arange(len(ngrams))
    return index


def _sample_excerpts(texts: list[str]) -> list[str]:
    rng = np.random.default_rng(0)
    lengths = rng.choice(_EXCERPT_LENGTHS, len(texts))
    starts = rng.integers(np.maximum(np.array(list(map(len, texts))) - lengths, 0) + 1)
    return [
        text[start : start + length]
        for text, start, length in zip(texts, starts, lengths)
    ]
