"""Approximate maximum inner product search (MIPS) over a distributed kd-tree.

The tree indexes low-dimensional projections. Its top levels are built from a sample and partition
the space into regions. Each region's vectors form one shard, or several if the region is oversized,
and each task builds the lower levels for its shard. A query first probes a shard in its own region.
The k-th best score there bounds the search radius under the stopping criterion, and a second pass
probes only the shards within that radius.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import batched_udf
from starloom.llm.kd_tree import KdTree
from starloom.llm.projection import ProjectedIndex, Projection
from starloom.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from starloom.operators.lookup import join_lookup
from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MAX_TOP_LEVELS = 12


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    n_components: int = 12,
    confidence: float = 0.99,
    shard_rows: int = 2**13,
    block_rows: int = 2**11,
    sample_rows: int = 2**16,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query is never its
    own neighbour. The score is the exact inner product in double precision, ranks start at 1, and
    ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite value. Duplicate ids are deduplicated by keeping the smallest vector in sort
    order. Shorter vectors are zero-padded.

    Args:
        n_components: Number of dimensions to project to.
        confidence: Minimum probability of finding each true neighbour.
        shard_rows: Approximate number of vectors indexed per task.
        block_rows: Approximate number of queries processed per task.
        sample_rows: Sample size for building the tree's top levels. Every vector is still indexed.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1")
    scratch = create_scratch_folder(vectors.sparkSession)
    size_metrics = {"rows": F.count("*"), "dimensions": F.max(F.size("vector"))}
    vectors, vector_stats = stage_with_metrics(
        _get_valid_vectors(vectors), scratch, longest=F.max(_l2_norm()), **size_metrics
    )
    queries, query_stats = stage_with_metrics(
        _get_valid_vectors(queries), scratch, **size_metrics
    )
    if not vector_stats["rows"] or not query_stats["rows"]:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), k
        )
    dimensions = max(vector_stats["dimensions"], query_stats["dimensions"])
    projection = Projection(
        dimensions, vector_stats["longest"], n_components, confidence
    )
    partitioner = _ShardPartitioner(
        vectors, vector_stats["rows"], projection, shard_rows, sample_rows
    )
    vectors = stage(vectors.withColumn("shard", partitioner.of_vector()), scratch)

    def search(probes: DataFrame) -> DataFrame:
        return _search_shards(
            vectors, stage(probes, scratch), projection, k, block_rows
        )

    queries = stage(queries.withColumn("home", partitioner.of_query()), scratch)
    no_threshold = F.lit(float("-inf"))
    initial_results = stage(
        search(queries.withColumns({"shard": F.col("home"), "floor": no_threshold})),
        scratch,
    )
    thresholds = initial_results.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    remaining_probes = (
        join_lookup(queries, thresholds, {"vec_id": "query_id"}, ["floor"])
        .withColumn("floor", F.coalesce("floor", no_threshold))
        .withColumn("shard", partitioner.within_reach())
        .withColumn("shard", F.explode("shard"))
        .where("shard <> home")
    )
    return _select_top_k(initial_results.union(search(remaining_probes)), k)


class _ShardPartitioner:
    """Assigns vectors and queries to shards using the top levels of the kd-tree.

    Methods return column expressions over ``vec_id`` and ``vector``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        projection: Projection,
        rows: int,
        sample_rows: int,
    ) -> None:
        self._projection = projection
        point = self._column(
            lambda matrix: pa.array([*projection.of_vectors(matrix)]), "array<double>"
        )
        is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(count // sample_rows + 1)) == 0
        sample = vectors.where(is_sampled).select("vec_id", point.alias("point"))
        sample = (
            sample.orderBy("vec_id")
            .limit(sample_rows)
            .toArrow()["point"]
            .combine_chunks()
        )
        sample = RaggedArray.of_lists(sample).values.reshape(-1, projection.directions)
        self._regions = KdTree(
            sample, min((count // rows).bit_length(), _MAX_TOP_LEVELS)
        ).boxes

        region_counts = vectors.select(
            self._region(projection.of_vectors).alias("region")
        )
        region_counts = dict(region_counts.groupBy("region").count().collect())
        shard_counts = [
            region_counts.get(region, 0) // (2 * rows) + 1
            for region in range(len(self._regions))
        ]
        self._first_shards = lengths_to_offsets(shard_counts)

    def of_vector(self) -> Column:
        return self._shard(self._projection.of_vectors)

    def of_query(self) -> Column:
        return self._shard(self._projection.of_queries)

    def within_reach(self) -> Column:
        """Return the shards within a query's search radius, given its score threshold ``floor``."""
        projection = self._projection
        regions = self._regions
        shard_offsets = self._first_shards

        def find_candidate_shards(
            queries: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            squared_radii = projection.reach(
                thresholds, np.linalg.norm(queries, axis=1)
            )
            in_range = (
                regions.distances(projection.of_queries(queries))
                <= squared_radii[:, None]
            )
            shards = RaggedArray(np.arange(shard_offsets[-1]), shard_offsets).take(
                in_range.nonzero()[1]
            )
            return shards.joined(lengths_to_offsets(in_range.sum(axis=1))).to_lists()

        return self._column(find_candidate_shards, "array<long>", F.col("floor"))

    def _region(self, project: Callable) -> Column:
        regions = self._regions
        return self._column(
            lambda matrix: pa.array(regions.holding(project(matrix))), "long"
        )

    def _shard(self, project: Callable) -> Column:
        regions = self._regions
        shard_offsets = self._first_shards

        def assign_shards(matrix: np.ndarray, id_hashes: np.ndarray) -> pa.Array:
            region_ids = regions.holding(project(matrix))
            return pa.array(
                shard_offsets[region_ids]
                + id_hashes % np.diff(shard_offsets)[region_ids]
            )

        return self._column(assign_shards, "long", F.xxhash64("vec_id"))

    def _column(
        self, func: Callable, result_type: str, *extra_columns: Column
    ) -> Column:
        dimensions = self._projection.dimensions

        def process_batch(vectors: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
            return func(
                _matrix(vectors, dimensions),
                *[array.to_numpy() for array in extra_arrays],
            )

        return batched_udf(process_batch, result_type, 2**14)("vector", *extra_columns)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the norm null.
    is_valid = F.isnotnull("vec_id") & (_l2_norm() > 0) & (_l2_norm() < float("inf"))
    return rows.where(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))


def _search_shards(
    vectors: DataFrame,
    probes: DataFrame,
    projection: Projection,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top matches per probed shard. Shards are replicated per query block."""
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("vec_id", "shard"), F.col("blocks")).alias("block")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    probes = join_lookup(probes, block_counts, ["shard"], ["blocks"], "inner")
    vectors = join_lookup(vectors, block_counts, ["shard"], ["blocks"], "inner")

    def search_block(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        vector_table = vector_table.sort_by("vec_id")
        query_ids = query_table["vec_id"].to_numpy()
        matrix = _matrix(vector_table["vector"].combine_chunks(), projection.dimensions)
        queries = _matrix(query_table["vector"].combine_chunks(), projection.dimensions)
        index = ProjectedIndex(vector_table["vec_id"].to_numpy(), matrix, projection)
        results = [
            index.search(query_id, query, k, threshold)
            for query_id, query, threshold in zip(
                query_ids, queries, query_table["floor"].to_numpy()
            )
        ]
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids, _ in results]),
                "vec_id": np.concatenate(
                    [np.zeros(0, np.int64), *[ids for ids, _ in results]]
                ),
                "score": np.concatenate(
                    [np.zeros(0), *[scores for _, scores in results]]
                ),
            }
        )

    grouped_vectors = vectors.select(
        "shard", all_block_ids, "vec_id", "vector"
    ).groupBy("shard", "block")
    grouped_queries = probes.select(
        "shard", block_id, "vec_id", "vector", "floor"
    ).groupBy("shard", "block")
    return grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_block, _RESULT_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    vectors = RaggedArray.of_lists(column)
    matrix = np.zeros((len(column), dimensions))
    matrix.ravel()[
        ranges(dimensions * np.arange(len(column)), vectors.lengths)
    ] = vectors.values
    return matrix
