"""Gaussian random projections and early termination for maximum inner product search.

Adding one coordinate gives all vectors the same norm, which reduces maximum inner product search to
nearest-neighbour search (Bachrach et al., 2014). Projecting onto ``m`` Gaussian directions scales a
squared distance by a chi-square variable with ``m`` degrees of freedom. This bounds the probability
that a true neighbour appears distant after projection (Sun, Wang, Qin, Zhang and Lin, 2014).
"""

from __future__ import annotations

import math

import numpy as np

from starloom.llm.kd_tree import KdTree

# Prevents rounding error from excluding a vector that ties with the last result.
_TOLERANCE = 1e-9


class Projection:
    """Projects queries and vectors to a low-dimensional space. ``longest`` bounds the vector norm."""

    def __init__(
        self, dimensions: int, longest: float, num_components: int, confidence: float
    ) -> None:
        self.dimensions = dimensions
        self.directions = num_components
        self.longest = longest
        self._matrix = np.random.default_rng(0).standard_normal(
            (dimensions + 1, num_components)
        )
        self._stretch = chi_square_quantile(num_components, confidence)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]) @ self._matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self._matrix[:-1]
        )

    def reach(
        self, score: np.ndarray | float, query_norm: np.ndarray | float
    ) -> np.ndarray:
        """Return a high-probability bound on the squared projected distance for this score."""
        return self._stretch * (2 - 2 * score / self.longest / query_norm + _TOLERANCE)


class ProjectedIndex:
    """A kd-tree index over the projections of one shard of vectors, sorted by ascending id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._rough = (vectors / projection.longest).astype(np.float32)
        self._tree = KdTree(
            projection.of_vectors(vectors), (len(ids) // 128).bit_length()
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors found.

        Excludes ``query_id`` and scores below ``min_score``. Candidates are verified in order of
        projected distance, stopping once any vector that beats the k-th score would have been
        visited with high probability.
        """
        (projected_query,), query_norm = self._projection.of_queries(
            query[None]
        ), np.linalg.norm(query)
        top_indices = np.zeros(0, int)
        top_scores = np.zeros(0)
        # Prune most candidates in single precision, then score the rest exactly.
        unit_query = (query / query_norm).astype(np.float32)
        score_scale = query_norm * self._projection.longest
        error_bound = (len(query) + 2) * np.finfo(np.float32).eps
        squared_radius = self._projection.reach(min_score, query_norm)
        for candidates, distances in self._tree.nearest_first(projected_query):
            candidates = candidates.compress(distances <= squared_radius)
            approx_scores = self._rough.take(candidates, axis=0) @ unit_query
            candidates = candidates.compress(
                approx_scores >= min_score / score_scale - error_bound
            )
            exact_scores = np.einsum("ij,j->i", self._vectors[candidates], query)
            is_eligible = (exact_scores >= min_score) & (
                self._ids[candidates] != query_id
            )
            if is_eligible.any():
                top_indices = np.concatenate([top_indices, candidates[is_eligible]])
                top_scores = np.concatenate([top_scores, exact_scores[is_eligible]])
                order = np.lexsort((top_indices, -top_scores))[:k]
                top_indices = top_indices[order]
                top_scores = top_scores[order]
                min_score = top_scores[-1] if len(top_scores) == k else min_score
                squared_radius = self._projection.reach(min_score, query_norm)
            if distances.max() > squared_radius:
                break
        return self._ids[top_indices], top_scores


def chi_square_quantile(dof: int, probability: float) -> float:
    """Compute a chi-square quantile with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_square_cdf(dof, middle) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(dof: int, value: float) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    exponents = (dof / 2 + i for i in range(int(value) + 100))
    log_terms = (
        exponent * math.log(value / 2) - value / 2 - math.lgamma(exponent + 1)
        for exponent in exponents
    )
    return sum(map(math.exp, log_terms))
