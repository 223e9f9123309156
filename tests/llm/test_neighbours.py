import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.kd_tree import KdTree
from starloom.llm.neighbours import find_nearest_neighbours
from starloom.llm.projection import ProjectedIndex, Projection, chi_square_quantile
from tests.compare import collect_sorted_rows
from tests.llm.corpora import stored, with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count, dimensions=24):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, dimensions))
    return centres[rng.integers(30, size=count)] + 0.1 * rng.normal(
        size=(count, dimensions)
    )


def recall(results, vectors, query_ids, k):
    """Validate ranks and scores, then return mean recall@k against a brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: np.sum(vector * vectors[query_id])
            for vec_id, vector in vectors.items()
        }
        true_top_k = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert neighbours == [
            (n + 1, neighbours[n][1], pytest.approx(scores[neighbours[n][1]]))
            for n in range(k)
        ]
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len({vec_id for _, vec_id, _ in neighbours} & set(true_top_k))
    return hits / k / len(query_ids)


@pytest.mark.parametrize(
    ("degrees", "share", "value"), [(1, 0.95, 3.841), (12, 0.99, 26.217)]
)
def test_chi_square_quantile_matches_reference_values(degrees, share, value):
    assert chi_square_quantile(degrees, share) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("count", [1, 2, 3, 3000])
def test_kd_tree_yields_all_points_in_distance_order(count):
    points = np.round(generate_clustered_vectors(count, dimensions=4), 1)
    indices, distances = zip(*KdTree(points, 5).nearest_first(np.ones(4)))
    indices = np.concatenate(indices)
    expected = ((points - 1) ** 2).sum(axis=1)
    assert sorted(indices) == list(range(count))
    assert np.allclose(np.concatenate(distances), expected[indices])
    assert np.allclose(
        np.concatenate([np.sort(batch) for batch in distances]), np.sort(expected)
    )


def test_early_termination_skips_most_clustered_vectors(monkeypatch):
    visited, nearest_first = [], KdTree.nearest_first

    def nearest_first_spy(tree, query):
        for indices, distances in nearest_first(tree, query):
            visited.extend(indices)
            yield indices, distances

    monkeypatch.setattr(KdTree, "nearest_first", nearest_first_spy)
    vectors = generate_clustered_vectors(9000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(9000), vectors, Projection(24, 1.0, 12, 0.99))
    ids, _ = index.search(0, vectors[0], 10, -np.inf)
    assert len(set(ids) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
    assert len(visited) < 900


def test_recall_is_high_across_shards_with_varying_norms_and_many_duplicates(spark):
    matrix = generate_clustered_vectors(1500) * np.random.default_rng(2).uniform(
        0.5, 2, (1500, 1)
    )
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    size_options = {"shard_rows": 100, "block_rows": 30, "sample_rows": 300}
    results = collect_sorted_rows(
        find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, **size_options)
    )
    assert recall(results, dict(enumerate(matrix)), range(0, 1500, 20), 10) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (4, [3.0, 0.0]),
        (3, [3.0]),
        (3, [3.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "shard", "score"
    )
    results = collect_sorted_rows(
        find_nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"))
    )
    assert results == [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    result_df = find_nearest_neighbours(empty_df, empty_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.count() == 0
    )


def test_nearest_embeddings_job_has_high_recall(spark, samples):
    vectors = stored(samples / "sf0.01", "embeddings", "embedding", key="vec_id")
    vectors = {vec_id: np.array(vector) for vec_id, vector in vectors.items()}
    results = collect_sorted_rows(
        jobs.nearest_embeddings(spark, str(samples / "sf0.01"))
    )
    assert (
        recall(results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.95
    )
