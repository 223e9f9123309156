"""Graph algorithms built on iterative joins. Each iteration is staged to truncate lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import join_lookup
from starloom.sources.paths import ManagedFolder, StoragePath
from starloom.sources.scratch import stage_with_metrics

# Nodes with more inbound/outbound path pairs than this are salted across tasks.
_CONNECTIONS_PER_SALT = 10_000


def connected_components(edges: DataFrame, scratch: StoragePath) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's minimum node, ``least``.

    The minimum node itself is omitted. Edges point to their smaller endpoint. In each iteration, a
    node's edge to its minimum neighbour advances to that neighbour's minimum, and its other edges
    are reattached to the minimum neighbour (hooking and pointer jumping; see Liu and Tarjan, 2019).
    Chains shrink geometrically, the edge count never grows, and no adjacency lists are collected.
    """
    edges = _canonicalize_edges(edges.withColumn("moved", F.lit(True)))
    previous_folder = None
    while True:
        folder = ManagedFolder(scratch, "links")
        edges, metrics = stage_with_metrics(edges, folder, moved=F.count_if("moved"))
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
        if metrics["moved"] == 0:
            return edges.select("node", F.col("lesser").alias("least"))
        parents = edges.groupBy("node").agg(F.min("lesser").alias("least"))
        joined = join_lookup(edges, parents, ["node"], ["least"], origin=edges)
        joined = join_lookup(
            joined, parents, {"lesser": "node"}, {"onward": "least"}, origin=edges
        )
        is_reattached = F.col("lesser") != F.col("least")
        next_edges = joined.select(
            F.when(is_reattached, F.col("least")).otherwise(F.col("node")).alias("a"),
            F.coalesce("onward", "lesser").alias("b"),
            (is_reattached | F.isnotnull("onward")).alias("moved"),
        )
        edges = _canonicalize_edges(next_edges)


def find_shortest_paths(edges: DataFrame, scratch: StoragePath) -> DataFrame:
    """Return the fewest ``legs`` from each ``origin`` to every other reachable ``destination``.

    ``first_stop`` is the minimum first stop among the shortest paths. This is a breadth-first
    search from all origins at once, extending only the frontier (the longest paths found so far).
    When the frontier is no larger than the edge set, it is extended by all known paths instead of
    single edges, so the path length along a long chain doubles in each iteration.
    """
    endpoints = ["origin", "destination"]
    direct = (
        edges.where(F.col("origin") != F.col("destination"))
        .select(*endpoints)
        .distinct()
    )
    direct = direct.withColumns({"legs": F.lit(1), "first_stop": F.col("destination")})
    direct, metrics = stage_with_metrics(direct, scratch, longest=F.count("*"))
    edge_count = metrics["longest"]

    paths, frontier, depth = direct, direct, 1
    while metrics["longest"]:
        extensions, step = (
            (paths, depth) if metrics["longest"] <= edge_count else (direct, 1)
        )
        depth += step
        new_paths = _extend_paths(frontier, extensions).join(
            paths, endpoints, "left_anti"
        )
        is_frontier = F.col("legs") == depth
        new_paths, metrics = stage_with_metrics(
            new_paths, scratch, longest=F.count_if(is_frontier)
        )
        paths = paths.unionByName(new_paths)
        frontier = new_paths.where(is_frontier)
    return paths


def join_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join each path to the extensions that start at its destination, ``via``, salting hubs.

    A hub's arrivals times its departures can dominate the output, yet come from too few input rows
    for adaptive query execution to detect the skew. Its arrivals are therefore salted by origin,
    and its departures replicated for each salt.
    """
    arrivals = paths.withColumnRenamed("destination", "via")
    departures = extensions.selectExpr(
        "origin AS via", "destination", "legs AS more_legs"
    )
    endpoints = arrivals.selectExpr("via", "true AS arrives")
    endpoints = endpoints.union(departures.selectExpr("via", "false"))
    inbound = F.count_if("arrives")
    outbound = F.count_if(~F.col("arrives"))
    salts = F.least(F.ceil(inbound / _CONNECTIONS_PER_SALT * outbound), inbound).alias(
        "salts"
    )
    hubs = endpoints.groupBy("via").agg(salts).where("salts > 1")

    def repartition_salted(df: DataFrame, salt: Column) -> DataFrame:
        # Set the partition count explicitly, or Spark would coalesce these small partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = (
            join_lookup(df, hubs, ["via"], ["salts"])
            .withColumn("salt", salt)
            .drop("salts")
        )
        return salted.repartition(num_partitions, "via", "salt")

    num_salts = F.coalesce("salts", F.lit(1))
    origin_salt = F.pmod(F.xxhash64("origin"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return repartition_salted(arrivals, origin_salt).join(
        repartition_salted(departures, all_salts), ["via", "salt"]
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lesser"))
        .agg(F.max("moved").alias("moved"))
    )


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    candidate = F.struct(
        (F.col("legs") + F.col("more_legs")).alias("legs"), "first_stop"
    )
    return (
        join_paths(paths, extensions)
        .where(F.col("origin") != F.col("destination"))
        .groupBy("origin", "destination")
        .agg(F.min(candidate).alias("best"))
        .select("origin", "destination", "best.*")
    )
