from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators.graph import (
    connected_components,
    join_paths,
    find_shortest_paths,
)
from tests.compare import collect_sorted_rows

CHAIN = Random(5).sample(range(40), 40)
GRAPHS = {
    "empty": [],
    "chain": list(zip(CHAIN, CHAIN[1:])),
    "ring": [(node, (node + 1) % 9) for node in range(9)],
    "star": [(20, node) for node in range(40)]
    + [(node, 20) for node in range(0, 40, 3)],
    "random": list(
        zip(Random(6).choices(range(50), k=70), Random(7).choices(range(50), k=70))
    ),
}


def reference_shortest_paths(
    edges: list[tuple[int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    paths: dict[tuple[int, int], tuple[int, int]] = {}
    frontier = {(src, dst, 1, dst) for src, dst in edges if src != dst}
    while frontier:
        for src, dst, hops, first_hop in sorted(frontier):
            paths.setdefault((src, dst), (hops, first_hop))
        frontier = {
            (src, neighbor, hops + 1, first_hop)
            for src, dst, hops, first_hop in frontier
            for via, neighbor in edges
            if via == dst and neighbor != src and (src, neighbor) not in paths
        }
    return paths


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_map_nodes_to_min_reachable_id(spark, folder, shape):
    edges = GRAPHS[shape]
    component_ids = {}
    for node, reachable_node in sorted(
        reference_shortest_paths(edges + [edge[::-1] for edge in edges])
    ):
        if reachable_node < node:
            component_ids.setdefault(node, reachable_node)
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), folder
    )
    assert collect_sorted_rows(components_df) == sorted(component_ids.items())
    assert len(folder.names()) == 1


@pytest.mark.parametrize("shape", GRAPHS)
def test_finds_shortest_paths_and_breaks_ties_by_min_first_hop(spark, folder, shape):
    edges_df = spark.createDataFrame(
        GRAPHS[shape] + [(None, 1)], "origin int, destination int"
    )
    expected = [
        (*endpoints, *path)
        for endpoints, path in reference_shortest_paths(GRAPHS[shape]).items()
    ]
    assert collect_sorted_rows(find_shortest_paths(edges_df, folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_join_paths_balances_partitions_for_high_degree_node(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    configure({"spark.sql.shuffle.partitions": "8"})
    inbound_df = spark.range(1, 2001).selectExpr(
        "id AS origin", "0L AS destination", "1 AS legs"
    )
    edges_df = inbound_df.union(inbound_df.select("destination", "origin", "legs"))
    partition_counts_df = (
        join_paths(edges_df, edges_df).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 2000 * 2001
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
